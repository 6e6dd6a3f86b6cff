-- Status changes per hour of event time.
WITH h AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL)
SELECT date_trunc('hour', changed_at) AS window_start, new_status, count(*) AS n
FROM h GROUP BY 1, 2
