SELECT 'dau_info_' || index_date AS index_name, mid AS doc_id,
    '{' || concat_ws(',',
        '"mid":' || to_json(mid), '"uid":' || to_json(uid), '"ar":' || to_json(ar),
        '"ch":' || to_json(ch), '"vc":' || to_json(vc), '"dt":' || to_json(dt),
        '"hr":' || to_json(hr), '"mi":' || to_json(mi), '"ts":' || ts
    ) || '}' AS doc
FROM dau_index
