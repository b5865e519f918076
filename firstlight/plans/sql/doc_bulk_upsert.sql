SELECT index_name, doc_id, max(write_id) AS write_id, count(DISTINCT write_id) AS doc_version,
    arg_max(doc, write_id) AS doc
FROM doc_writes
WHERE doc_id <> '' AND CASE WHEN json_valid(doc) THEN json_type(doc) END = 'OBJECT'
GROUP BY ALL
