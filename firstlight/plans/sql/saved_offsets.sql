SELECT topic, group_id, partition_id, 'offset:' || topic || ':' || group_id AS offset_key, batch_id,
    until_offset AS saved_offset, saved_at
FROM last_saves
