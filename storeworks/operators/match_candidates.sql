-- Every task in progress paired with each eligible specialist of its chosen
-- trade in the store's region.
WITH tasks AS (
  SELECT DISTINCT t.id AS task_id, n.specialization_id, lower(regexp_replace(s.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region
  FROM service_tasks t JOIN task_needs n ON n.task_id = t.id JOIN stores s ON s.id = t.store_id
  WHERE t.status = 'in_progress'
), specs AS (
  SELECT id AS specialist_id, specialization_id, lower(regexp_replace(region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region FROM specialists
  WHERE contract_status = 'active' AND is_available = TRUE
)
SELECT DISTINCT t.task_id, s.specialist_id FROM tasks t
JOIN specs s ON s.specialization_id = t.specialization_id AND s.region = t.region
