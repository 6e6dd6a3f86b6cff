-- Candidates per routed task, same region and any region.
WITH tasks AS (
  SELECT DISTINCT t.id AS task_id, n.specialization_id, lower(regexp_replace(s.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region
  FROM service_tasks t JOIN task_needs n ON n.task_id = t.id JOIN stores s ON s.id = t.store_id
  WHERE t.status = 'in_progress'
), specs AS (
  SELECT id, specialization_id, lower(regexp_replace(region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region FROM specialists
  WHERE contract_status = 'active' AND is_available = TRUE
)
SELECT t.task_id,
  (SELECT count(*) FROM specs s WHERE s.specialization_id = t.specialization_id AND s.region = t.region) AS n_same_region,
  (SELECT count(*) FROM specs s WHERE s.specialization_id = t.specialization_id) AS n_any_region
FROM tasks t
