-- Task counts over region > store > month > status with subtotals.
WITH j AS (
  SELECT lower(regexp_replace(s.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region, t.store_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month, t.status
  FROM service_tasks t JOIN stores s ON s.id = t.store_id
)
SELECT CAST(4 - grouping(status) - grouping(month) - grouping(store_id) - grouping(region) AS INTEGER) AS level,
  region, store_id, month, status, count(*) AS n_tasks, count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled
FROM j GROUP BY ROLLUP (region, store_id, month, status)
