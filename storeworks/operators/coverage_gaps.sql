-- Trade and region pairs with tasks routed to recruitment.
WITH tasks AS (
  SELECT DISTINCT t.id AS task_id, n.specialization_id, lower(regexp_replace(s.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region
  FROM service_tasks t JOIN task_needs n ON n.task_id = t.id JOIN stores s ON s.id = t.store_id
  WHERE t.status = 'in_progress'
), specs AS (
  SELECT id, specialization_id, lower(regexp_replace(region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region FROM specialists
  WHERE contract_status = 'active' AND is_available = TRUE
), recruit AS (
  SELECT * FROM tasks t WHERE NOT EXISTS (
    SELECT 1 FROM specs s WHERE s.specialization_id = t.specialization_id AND s.region = t.region)
)
SELECT r.specialization_id, r.region, count(*) AS n_tasks,
  (SELECT count(*) FROM specs s WHERE s.specialization_id = r.specialization_id) AS n_specialists_any_region
FROM recruit r GROUP BY r.specialization_id, r.region
