SELECT to_timestamp((epoch_us(received_at) // 900000000 - back) * 900) AS window_start,
    count(DISTINCT mid) AS devices, count(*) AS line_count
FROM (SELECT received_at, mid, unnest([0, 1, 2, 3]) AS back FROM log_lines WHERE reason IS NULL)
GROUP BY ALL
