-- Closed tasks without closer, cancelled tasks without canceller.
SELECT DISTINCT * FROM (
  SELECT 'service_tasks' AS table_name, id AS row_id, 'terminal_actor' AS rule, 'closed_by' AS column_name
  FROM service_tasks WHERE status = 'closed' AND closed_by IS NULL
  UNION ALL
  SELECT 'service_tasks', id, 'terminal_actor', 'cancelled_by'
  FROM service_tasks WHERE status = 'cancelled' AND cancelled_by IS NULL
)
