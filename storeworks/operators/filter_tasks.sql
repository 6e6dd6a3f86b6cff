-- Tasks new or in progress, at store 1 or one of the five busiest stores,
-- overlapping March 2025.
WITH busiest AS (
  SELECT store_id FROM service_tasks WHERE store_id IS NOT NULL
  GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT 5
)
SELECT id, store_id, status, date_start, date_end, title
FROM service_tasks
WHERE status IN ('new', 'in_progress')
  AND (store_id = 1 OR store_id IN (SELECT store_id FROM busiest))
  AND date_start <= DATE '2025-03-31' AND date_end >= DATE '2025-03-01'
