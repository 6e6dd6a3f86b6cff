-- Hand-off notifications from the log and the recruitment requests.
WITH n AS (
  SELECT DISTINCT CASE WHEN new_status = 'in_progress' THEN 'task_sent' ELSE 'task_cancelled' END AS kind,
    'office_manager' AS recipient_role, id AS source_id, task_id, changed_at AS at
  FROM task_status_history
  WHERE changed_at IS NOT NULL AND ((new_status = 'in_progress' AND old_status = 'new')
     OR (new_status = 'cancelled' AND old_status = 'in_progress'))
  UNION
  SELECT DISTINCT 'request_opened', 'hr_specialist', id, task_id, created_at FROM recruitment_requests
  WHERE created_at IS NOT NULL
)
SELECT n.kind, n.recipient_role, n.source_id, n.task_id, t.store_id, n.at
FROM n LEFT JOIN (SELECT DISTINCT id, store_id FROM service_tasks) t ON t.id = n.task_id
