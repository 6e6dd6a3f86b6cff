-- Completion time of recruitment requests per trade.
SELECT r.specialization_id, count(*) AS n_completed,
  avg((epoch_us(r.completed_at) - epoch_us(r.created_at)) / 86400000000.0) AS mean_days,
  count(*) FILTER (WHERE r.deadline IS NOT NULL AND CAST(r.completed_at AS DATE) <= r.deadline) AS n_on_time,
  count(*) FILTER (WHERE r.found_specialist_id IS NOT NULL AND r.found_specialist_id = t.assigned_specialist_id) AS n_found_assigned
FROM recruitment_requests r LEFT JOIN service_tasks t ON t.id = r.task_id
WHERE r.status = 'completed' AND r.completed_at >= r.created_at
GROUP BY 1
