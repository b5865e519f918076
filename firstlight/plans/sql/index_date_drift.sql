SELECT index_date, count(*) AS documents, count(*) FILTER (dt = index_date) AS same_day,
    count(*) FILTER (dt < index_date) AS earlier_day,
    count(*) FILTER (dt > index_date) AS later_day,
    count(*) FILTER (first_index < index_date) AS stored_before,
    coalesce(max(devices), 0) AS true_dau, documents - true_dau AS drift
FROM dau_index
JOIN (SELECT dt, mid, index_date AS first_index FROM device_days) USING (dt, mid)
LEFT JOIN (SELECT dt AS index_date, count(*) AS devices FROM device_days GROUP BY dt)
    USING (index_date)
GROUP BY index_date
