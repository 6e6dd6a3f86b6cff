-- Edits of tasks: the latest valid edit per task wins.
WITH last AS (
  SELECT task_id, max(changed_at) AS last_logged FROM task_status_history
  WHERE changed_at IS NOT NULL GROUP BY task_id
), j AS (
  SELECT c.cmd_id, c.task_id, c."at",
    CASE WHEN t.id IS NULL THEN 'unknown_target'
         WHEN NOT coalesce(u.role = 'store_manager' AND u.store_id = t.store_id, FALSE) THEN 'wrong_actor'
         WHEN NOT coalesce(t.status IN ('new', 'in_progress', 'completed'), FALSE) THEN 'wrong_status'
         WHEN c."at" IS NULL OR c."at" < l.last_logged OR ((c.title IS NULL OR regexp_replace(c.title, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') = '') OR length(rtrim(c.title)) > 300 OR c.date_start IS NULL OR c.date_end IS NULL OR c.date_end < c.date_start) THEN 'invalid_payload'
    END AS r0,
    row_number() OVER (PARTITION BY c.task_id, (CASE WHEN t.id IS NULL THEN 'unknown_target'
         WHEN NOT coalesce(u.role = 'store_manager' AND u.store_id = t.store_id, FALSE) THEN 'wrong_actor'
         WHEN NOT coalesce(t.status IN ('new', 'in_progress', 'completed'), FALSE) THEN 'wrong_status'
         WHEN c."at" IS NULL OR c."at" < l.last_logged OR ((c.title IS NULL OR regexp_replace(c.title, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') = '') OR length(rtrim(c.title)) > 300 OR c.date_start IS NULL OR c.date_end IS NULL OR c.date_end < c.date_start) THEN 'invalid_payload'
    END) IS NULL ORDER BY c."at" DESC, c.cmd_id DESC) AS rn
  FROM task_commands c
  LEFT JOIN service_tasks t ON t.id = c.task_id
  LEFT JOIN users u ON u.id = c.actor_id
  LEFT JOIN last l ON l.task_id = c.task_id
  WHERE c.kind = 'edit'
)
SELECT cmd_id, task_id,
  CASE WHEN r0 IS NULL AND rn = 1 THEN 'accepted' ELSE 'rejected' END AS outcome,
  CASE WHEN r0 IS NULL AND rn > 1 THEN 'superseded' ELSE r0 END AS reason
FROM j
