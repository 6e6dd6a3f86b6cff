-- Open requests whose task is already cancelled, assigned or closed.
SELECT r.id AS request_id, r.task_id, r.status AS request_status, t.status AS task_status,
  CASE t.status WHEN 'cancelled' THEN t.cancelled_at WHEN 'completed' THEN t.assigned_at ELSE t.closed_at END AS task_changed_at
FROM recruitment_requests r JOIN service_tasks t ON t.id = r.task_id
WHERE r.status IN ('new', 'in_progress') AND t.status IN ('cancelled', 'completed', 'closed')
