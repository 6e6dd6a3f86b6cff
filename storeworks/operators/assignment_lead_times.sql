-- Nearest-rank percentiles of hours from sending to assignment.
WITH v AS (
  SELECT DISTINCT t.id, n.specialization_id, CAST(date_trunc('month', t.sent_to_office_at) AS DATE) AS month,
    (epoch_us(t.assigned_at) - epoch_us(t.sent_to_office_at)) / 3600000000.0 AS hours
  FROM service_tasks t JOIN task_needs n ON n.task_id = t.id
  WHERE t.sent_to_office_at IS NOT NULL AND t.assigned_at IS NOT NULL AND t.assigned_at >= t.sent_to_office_at
)
SELECT specialization_id, month, count(*) AS n,
  quantile_disc(hours, 0.5) AS p50, quantile_disc(hours, 0.9) AS p90, max(hours) AS max_hours
FROM v GROUP BY 1, 2
