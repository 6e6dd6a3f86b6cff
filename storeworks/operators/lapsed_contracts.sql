-- Active specialists whose contract ended before 2026-07-01.
SELECT sp.id AS specialist_id, sp.contract_end,
  CAST(DATE '2026-07-01' - sp.contract_end AS INTEGER) AS days_lapsed,
  (SELECT count(*) FROM service_tasks t WHERE t.status = 'completed' AND t.assigned_specialist_id = sp.id) AS open_tasks
FROM specialists sp
WHERE sp.contract_status = 'active' AND sp.contract_end < DATE '2026-07-01'
