-- Archived tasks per specialist and month of planned start.
SELECT sp.id AS group_id, CAST(date_trunc('month', t.date_start) AS DATE) AS month,
  count(*) AS n_tasks, CAST(sum(t.date_end - t.date_start + 1) AS BIGINT) AS planned_days,
  count(DISTINCT t.store_id) AS n_stores
FROM service_tasks t LEFT JOIN specialists sp ON sp.id = t.assigned_specialist_id
WHERE t.status IN ('completed', 'closed')
GROUP BY 1, 2
