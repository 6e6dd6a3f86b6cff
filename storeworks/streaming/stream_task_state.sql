-- Each task's current status from the dated, de-duplicated log.
WITH h AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL)
SELECT task_id, arg_max(new_status, (changed_at, id)) AS status, max(changed_at) AS since, count(*) AS n_changes
FROM h GROUP BY task_id
