-- Recruitment requests per trade and status.
SELECT r.specialization_id, r.status, any_value(z.name) AS specialization, count(*) AS n_requests,
  count(*) FILTER (WHERE r.deadline IS NULL) AS n_without_deadline
FROM recruitment_requests r LEFT JOIN specializations z ON z.id = r.specialization_id
GROUP BY 1, 2
