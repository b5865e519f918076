SELECT *, dt::DATE AS day, count(*) OVER (PARTITION BY dt, mid) AS copies
FROM dau_index
QUALIFY index_date = min(index_date) OVER (PARTITION BY dt, mid)
