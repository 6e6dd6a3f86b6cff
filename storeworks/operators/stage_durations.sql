-- Time spent in each status, per dated log row.
WITH h AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL)
SELECT task_id, id AS history_id, new_status AS status, changed_at AS entered_at,
  lead(changed_at) OVER w AS left_at,
  CAST(floor((epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS seconds
FROM h WINDOW w AS (PARTITION BY task_id ORDER BY changed_at, id)
