-- Status changes per month with the median seconds in the previous status.
WITH h AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL),
d AS (SELECT *, lag(new_status) OVER w AS prev_status, lag(changed_at) OVER w AS prev_at, row_number() OVER w AS rn
      FROM h WINDOW w AS (PARTITION BY task_id ORDER BY changed_at, id))
SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month, prev_status AS from_status, new_status AS to_status,
  count(*) AS n,
  CAST(quantile_disc(CAST(floor((epoch_us(changed_at) - epoch_us(prev_at)) / 1000000) AS BIGINT), 0.5) AS BIGINT) AS median_seconds
FROM d WHERE rn > 1 GROUP BY 1, 2, 3
