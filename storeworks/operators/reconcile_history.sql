-- Stored status and milestone times that disagree with the log.
WITH h AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL),
m AS (
  SELECT task_id, arg_max(new_status, (changed_at, id)) AS h_status,
    max(changed_at) FILTER (WHERE new_status = 'in_progress') AS h_sent,
    max(changed_at) FILTER (WHERE new_status = 'completed') AS h_assigned,
    max(changed_at) FILTER (WHERE new_status = 'closed') AS h_closed,
    max(changed_at) FILTER (WHERE new_status = 'cancelled') AS h_cancelled
  FROM h GROUP BY task_id
), j AS (SELECT t.*, m.* EXCLUDE (task_id) FROM service_tasks t LEFT JOIN m ON m.task_id = t.id)
SELECT id AS task_id, 'status' AS field, status AS task_value, h_status AS history_value FROM j
  WHERE status IS DISTINCT FROM h_status
UNION ALL SELECT id, 'sent_to_office_at', strftime(sent_to_office_at, '%Y-%m-%d %H:%M:%S.%f'), strftime(h_sent, '%Y-%m-%d %H:%M:%S.%f') FROM j
  WHERE sent_to_office_at IS DISTINCT FROM h_sent
UNION ALL SELECT id, 'assigned_at', strftime(assigned_at, '%Y-%m-%d %H:%M:%S.%f'), strftime(h_assigned, '%Y-%m-%d %H:%M:%S.%f') FROM j
  WHERE assigned_at IS DISTINCT FROM h_assigned
UNION ALL SELECT id, 'closed_at', strftime(closed_at, '%Y-%m-%d %H:%M:%S.%f'), strftime(h_closed, '%Y-%m-%d %H:%M:%S.%f') FROM j
  WHERE closed_at IS DISTINCT FROM h_closed
UNION ALL SELECT id, 'cancelled_at', strftime(cancelled_at, '%Y-%m-%d %H:%M:%S.%f'), strftime(h_cancelled, '%Y-%m-%d %H:%M:%S.%f') FROM j
  WHERE cancelled_at IS DISTINCT FROM h_cancelled
