-- Each task's status at 2025-06-30 23:59:59 from the log.
WITH h AS (SELECT DISTINCT * FROM task_status_history
           WHERE changed_at IS NOT NULL AND changed_at <= TIMESTAMP '2025-06-30 23:59:59')
SELECT task_id, arg_max(new_status, (changed_at, id)) AS status, max(changed_at) AS since
FROM h GROUP BY task_id
