-- New tasks from create commands, with ids above the largest task id.
WITH j AS (
  SELECT c.cmd_id, c."at", u.store_id AS actor_store,
    CASE WHEN NOT coalesce(u.role = 'store_manager' AND u.store_id IN (SELECT id FROM stores WHERE id IS NOT NULL), FALSE) THEN 'wrong_actor'
         WHEN c."at" IS NULL OR ((c.title IS NULL OR regexp_replace(c.title, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') = '') OR length(rtrim(c.title)) > 300 OR c.date_start IS NULL OR c.date_end IS NULL OR c.date_end < c.date_start) THEN 'invalid_payload'
    END AS reason
  FROM task_commands c LEFT JOIN users u ON u.id = c.actor_id
  WHERE c.kind = 'create'
), ok AS (
  SELECT cmd_id, (SELECT coalesce(max(id), 0) FROM service_tasks) + row_number() OVER (ORDER BY "at", cmd_id) AS task_id
  FROM j WHERE reason IS NULL
)
SELECT j.cmd_id, CASE WHEN j.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, j.reason,
  ok.task_id, CASE WHEN j.reason IS NULL THEN j.actor_store END AS store_id,
  CASE WHEN j.reason IS NULL THEN 'new' END AS status
FROM j LEFT JOIN ok USING (cmd_id)
