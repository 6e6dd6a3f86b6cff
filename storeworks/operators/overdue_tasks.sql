-- Unclosed tasks whose planned work ended before 2026-07-01.
SELECT t.id AS task_id, t.store_id, t.status, CAST(DATE '2026-07-01' - t.date_end AS INTEGER) AS days_overdue,
  s.region AS store_region
FROM service_tasks t LEFT JOIN stores s ON s.id = t.store_id
WHERE t.status IN ('new', 'in_progress', 'completed') AND t.date_end < DATE '2026-07-01'
