-- Trades a store needs at least twice.
SELECT t.store_id, sp.specialization_id, count(*) AS n_tasks,
  min(t.date_start) AS first_start, max(t.date_start) AS last_start,
  CAST(max(t.date_start) - min(t.date_start) AS DOUBLE) / (count(*) - 1) AS mean_gap_days
FROM service_tasks t JOIN specialists sp ON sp.id = t.assigned_specialist_id
WHERE t.status IN ('completed', 'closed')
GROUP BY 1, 2 HAVING count(*) >= 2
