SELECT topic, group_id, partition_id, batch_id,
    lag(until_offset) OVER (PARTITION BY topic, group_id, partition_id ORDER BY batch_id)
        AS expected_offset,
    from_offset,
    CASE WHEN from_offset > expected_offset THEN 'gap' ELSE 'replay' END AS kind,
    abs(from_offset - expected_offset) AS offset_count
FROM (SELECT DISTINCT * FROM offset_ledger)
QUALIFY from_offset <> expected_offset
