SELECT *, strftime(make_timestamp(epoch_us(received_at)) + INTERVAL 8 HOUR, '%Y-%m-%d') AS ingest_dt
FROM app_logs JOIN line_facts ON body IS NOT DISTINCT FROM line
