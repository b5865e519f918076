SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts FROM startups WHERE is_first
