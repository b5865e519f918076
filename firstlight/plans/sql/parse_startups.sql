SELECT partition_id, record_offset, mid, uid, ar, ch, vc, ts, dt, hr FROM startups
