-- Sent tasks with neither an assignment nor a cancellation within 72 hours.
WITH h AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL),
s AS (SELECT task_id, changed_at AS sent_at, changed_at + INTERVAL 72 HOUR AS due_at FROM h WHERE new_status = 'in_progress')
SELECT DISTINCT s.task_id, s.sent_at, s.due_at FROM s
WHERE s.due_at <= (SELECT max(changed_at) FROM h)
  AND NOT EXISTS (SELECT 1 FROM h WHERE h.task_id = s.task_id AND h.new_status IN ('completed', 'cancelled')
                  AND h.changed_at <= s.due_at)
