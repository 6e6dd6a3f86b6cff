-- Row-by-row validation of the task table against its parents.
WITH v AS (
  SELECT id, 'not_null' AS rule FROM service_tasks
  WHERE title IS NULL OR store_id IS NULL OR date_start IS NULL OR date_end IS NULL OR created_by IS NULL
  UNION ALL SELECT id, 'enum' FROM service_tasks WHERE status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
  UNION ALL SELECT id, 'length' FROM service_tasks WHERE length(rtrim(title)) > 300
  UNION ALL SELECT id, 'date_order' FROM service_tasks WHERE date_end < date_start
  UNION ALL SELECT id, 'foreign_key' FROM service_tasks
  WHERE store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
     OR assigned_specialist_id NOT IN (SELECT id FROM specialists WHERE id IS NOT NULL)
     OR created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
     OR assigned_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
     OR closed_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
     OR cancelled_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
), r AS (SELECT id, list_sort(list(DISTINCT rule)) AS reasons FROM v GROUP BY id)
SELECT t.id AS task_id, r.id IS NULL AS accepted, coalesce(r.reasons, []::VARCHAR[]) AS reasons
FROM (SELECT DISTINCT id FROM service_tasks) t LEFT JOIN r ON r.id IS NOT DISTINCT FROM t.id
