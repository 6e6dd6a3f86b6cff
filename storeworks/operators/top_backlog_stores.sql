-- The ten stores with most active tasks per region.
WITH a AS (
  SELECT lower(regexp_replace(s.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region, t.store_id, count(*) AS n_active, min(t.created_at) AS oldest_created_at
  FROM service_tasks t JOIN stores s ON s.id = t.store_id
  WHERE t.status IN ('new', 'in_progress') GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY n_active DESC, store_id) AS INTEGER) AS rank FROM a
)
SELECT region, store_id, n_active, oldest_created_at, rank FROM r WHERE rank <= 10
