-- Distinct status paths and their share of tasks.
WITH h AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL),
p AS (SELECT task_id, string_agg(new_status, '>' ORDER BY changed_at, id) AS variant FROM h GROUP BY task_id)
SELECT variant, count(*) AS n_tasks, count(*) / (SELECT count(*) FROM p)::DOUBLE AS share FROM p GROUP BY variant
