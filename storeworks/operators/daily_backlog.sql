-- Tasks per status at the end of each day from 2024-01-01 to 2026-06-30.
WITH h AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
per_day AS (SELECT task_id, CAST(changed_at AS DATE) AS d, arg_max(new_status, (changed_at, id)) AS status FROM h GROUP BY 1, 2),
spans AS (SELECT task_id, d, status, lead(d) OVER (PARTITION BY task_id ORDER BY d) AS until FROM per_day)
SELECT days.day, spans.status, count(*) AS n_tasks
FROM days JOIN spans ON spans.d <= days.day AND (spans.until IS NULL OR spans.until > days.day)
GROUP BY 1, 2
