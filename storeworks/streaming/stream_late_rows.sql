-- Rows more than a day behind the newest time among earlier arrivals.
WITH h AS (SELECT DISTINCT * FROM task_status_history),
m AS (SELECT *, max(changed_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM h)
SELECT id AS history_id, task_id, changed_at,
  CAST(floor((epoch_us(newest) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS behind_seconds
FROM m WHERE changed_at IS NOT NULL AND epoch_us(newest) - epoch_us(changed_at) > 86400000000
