SELECT arrival_dt, (arrival_dt::DATE - dt::DATE)::INT AS days_late, count(*) AS records,
    count(*) FILTER (is_first) AS first_seen
FROM startups
GROUP BY ALL
