SELECT log_id, route AS topic,
    CASE WHEN received_at <= (SELECT max(appended_at) FROM topic_records r WHERE r.topic = route)
         THEN 'lost' ELSE 'pending' END AS status
FROM log_lines
WHERE route IN ('STARTUP', 'EVENT')
    AND NOT EXISTS (SELECT 1 FROM topic_records r WHERE r.topic = route AND r.record_value = body)
