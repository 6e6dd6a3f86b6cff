-- Overlapping pairs of one specialist's assigned tasks.
WITH t AS (
  SELECT id, assigned_specialist_id AS sp, date_start, date_end FROM service_tasks
  WHERE status IN ('completed', 'closed') AND assigned_specialist_id IS NOT NULL AND date_end >= date_start
)
SELECT a.sp AS specialist_id, a.id AS task_a, b.id AS task_b,
  CAST(least(a.date_end, b.date_end) - greatest(a.date_start, b.date_start) + 1 AS INTEGER) AS overlap_days
FROM t a JOIN t b ON a.sp = b.sp AND a.id < b.id
 AND a.date_start <= b.date_end AND b.date_start <= a.date_end
