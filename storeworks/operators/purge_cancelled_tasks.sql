-- Outcome of purging tasks cancelled before 2025.
WITH c AS (SELECT DISTINCT id FROM service_tasks WHERE status = 'cancelled' AND cancelled_at < TIMESTAMP '2025-01-01 00:00:00'),
b AS (SELECT task_id, count(DISTINCT id) AS n FROM recruitment_requests WHERE task_id IN (SELECT id FROM c) GROUP BY 1),
l AS (SELECT task_id, count(*) AS n FROM (SELECT DISTINCT * FROM task_status_history) WHERE task_id IN (SELECT id FROM c) GROUP BY 1)
SELECT c.id AS task_id, CASE WHEN b.n IS NOT NULL THEN 'blocked' ELSE 'deleted' END AS outcome,
  CASE WHEN b.n IS NOT NULL THEN 0 ELSE coalesce(l.n, 0) END AS n_log_rows, coalesce(b.n, 0) AS n_blockers
FROM c LEFT JOIN b ON b.task_id = c.id LEFT JOIN l ON l.task_id = c.id
