SELECT partition_id, record_offset, dt, mid, ts,
    (row_number() OVER (PARTITION BY dt, mid ORDER BY arrival))::INT AS emission
FROM expiring_emissions
