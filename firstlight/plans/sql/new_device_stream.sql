SELECT mid, ch, vc, dt, ts
FROM startups ANTI JOIN dau_index USING (mid)
QUALIFY arrival = min(arrival) OVER (PARTITION BY mid)
