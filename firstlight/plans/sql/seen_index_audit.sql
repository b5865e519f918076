SELECT dt, mid, 'no_document' AS problem FROM seen_devices ANTI JOIN dau_index USING (dt, mid)
UNION
SELECT dt, mid, 'not_seen' FROM dau_index ANTI JOIN seen_devices USING (dt, mid)
WHERE (SELECT max(index_date)::DATE FROM dau_index) - dt::DATE IN (0, 1)
