-- Planned work days per specialist and month.
WITH t AS (
  SELECT id, assigned_specialist_id AS sp, date_start, date_end FROM service_tasks
  WHERE status IN ('completed', 'closed') AND assigned_specialist_id IS NOT NULL AND date_end >= date_start
), d AS (
  SELECT id, sp, CAST(unnest(generate_series(date_start, date_end, INTERVAL 1 DAY)) AS DATE) AS day FROM t
)
SELECT sp AS specialist_id, CAST(date_trunc('month', day) AS DATE) AS month,
  count(DISTINCT id) AS n_tasks, CAST(count(DISTINCT day) AS INTEGER) AS busy_days, count(*) AS booked_days
FROM d GROUP BY 1, 2
