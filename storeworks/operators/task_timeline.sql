-- First time of each milestone per task and the hours between them.
WITH h AS (SELECT * FROM task_status_history WHERE changed_at IS NOT NULL),
g AS (SELECT task_id,
  min(changed_at) FILTER (WHERE new_status = 'new') AS created_at,
  min(changed_at) FILTER (WHERE new_status = 'in_progress') AS sent_at,
  min(changed_at) FILTER (WHERE new_status = 'completed') AS assigned_at,
  min(changed_at) FILTER (WHERE new_status = 'closed') AS closed_at,
  min(changed_at) FILTER (WHERE new_status = 'cancelled') AS cancelled_at
  FROM h GROUP BY task_id)
SELECT *, (epoch_us(sent_at) - epoch_us(created_at)) / 3600000000.0 AS hours_to_send,
  (epoch_us(assigned_at) - epoch_us(sent_at)) / 3600000000.0 AS hours_to_assign,
  (epoch_us(closed_at) - epoch_us(assigned_at)) / 3600000000.0 AS hours_to_close
FROM g
