SELECT log_id, ingest_dt, route, body FROM log_lines
