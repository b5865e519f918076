SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts, partition_id, record_offset
FROM startups SEMI JOIN seen_devices USING (dt, mid) ANTI JOIN dau_index USING (dt, mid)
WHERE is_first
