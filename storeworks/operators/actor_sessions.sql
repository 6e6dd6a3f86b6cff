-- Work sessions per user with a thirty-minute inactivity gap.
WITH h AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(changed_at) OVER w IS NULL
                       OR epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM h WINDOW w AS (PARTITION BY changed_by ORDER BY changed_at, id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY changed_by ORDER BY changed_at, id ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT changed_by AS user_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
  count(*) AS n_changes, count(DISTINCT task_id) AS n_tasks
FROM n GROUP BY changed_by, sid
