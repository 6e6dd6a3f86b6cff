-- Assigning specialists to tasks in progress.
WITH last AS (
  SELECT task_id, max(changed_at) AS last_logged FROM task_status_history
  WHERE changed_at IS NOT NULL GROUP BY task_id
), j AS (
  SELECT c.cmd_id, c.task_id, c."at",
    CASE WHEN t.id IS NULL THEN 'unknown_target'
         WHEN NOT coalesce(u.role = 'office_manager', FALSE) THEN 'wrong_actor'
         WHEN NOT coalesce(t.status IN ('in_progress'), FALSE) THEN 'wrong_status'
         WHEN c."at" IS NULL OR c."at" < l.last_logged OR (c.specialist_id IS NULL OR c.specialist_id NOT IN (SELECT id FROM specialists WHERE id IS NOT NULL)) THEN 'invalid_payload'
    END AS r0,
    row_number() OVER (PARTITION BY c.task_id, (CASE WHEN t.id IS NULL THEN 'unknown_target'
         WHEN NOT coalesce(u.role = 'office_manager', FALSE) THEN 'wrong_actor'
         WHEN NOT coalesce(t.status IN ('in_progress'), FALSE) THEN 'wrong_status'
         WHEN c."at" IS NULL OR c."at" < l.last_logged OR (c.specialist_id IS NULL OR c.specialist_id NOT IN (SELECT id FROM specialists WHERE id IS NOT NULL)) THEN 'invalid_payload'
    END) IS NULL ORDER BY c."at", c.cmd_id) AS rn
  FROM task_commands c
  LEFT JOIN service_tasks t ON t.id = c.task_id
  LEFT JOIN users u ON u.id = c.actor_id
  LEFT JOIN last l ON l.task_id = c.task_id
  WHERE c.kind = 'assign'
)
SELECT cmd_id, task_id,
  CASE WHEN r0 IS NULL AND rn = 1 THEN 'accepted' ELSE 'rejected' END AS outcome,
  CASE WHEN r0 IS NULL AND rn > 1 THEN 'superseded' ELSE r0 END AS reason
FROM j
