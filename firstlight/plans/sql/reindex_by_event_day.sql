SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts, index_date AS source_index_date, copies
FROM device_days
