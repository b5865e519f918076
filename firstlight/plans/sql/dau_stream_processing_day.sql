SELECT 'dau_info_' || arrival_dt AS index_name, mid, uid, ar, ch, vc, dt, hr, mi, ts
FROM expiring_emissions
QUALIFY arrival = max(arrival) OVER (PARTITION BY arrival_dt, mid)
