SELECT DISTINCT * FROM offset_ledger
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY topic, group_id, partition_id)
