-- Open, overdue and late recruitment requests per trade and region.
SELECT specialization_id, region, count(*) AS n_requests,
  count(*) FILTER (WHERE status IN ('new', 'in_progress')) AS n_open,
  count(*) FILTER (WHERE status IN ('new', 'in_progress') AND deadline < DATE '2026-07-01') AS n_overdue,
  count(*) FILTER (WHERE status = 'completed' AND CAST(completed_at AS DATE) > deadline) AS n_late
FROM recruitment_requests GROUP BY 1, 2
