-- Tasks assigned and closed per user and ISO week.
WITH a AS (
  SELECT assigned_by AS user_id, CAST(date_trunc('week', assigned_at) AS DATE) AS week, 1 AS a, 0 AS c
  FROM service_tasks WHERE assigned_by IS NOT NULL AND assigned_at IS NOT NULL
  UNION ALL
  SELECT closed_by, CAST(date_trunc('week', closed_at) AS DATE), 0, 1
  FROM service_tasks WHERE closed_by IS NOT NULL AND closed_at IS NOT NULL
), g AS (
  SELECT user_id, week, CAST(sum(a) AS BIGINT) AS n_assigned, CAST(sum(c) AS BIGINT) AS n_closed FROM a GROUP BY 1, 2
)
SELECT g.user_id, g.week, g.n_assigned, g.n_closed, u.role FROM g LEFT JOIN users u ON u.id = g.user_id
