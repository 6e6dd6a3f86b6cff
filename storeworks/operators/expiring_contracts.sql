-- Active contracts ending within 30 days of 2026-07-01.
SELECT sp.id AS specialist_id, sp.specialization_id, sp.contract_end,
  CAST(sp.contract_end - DATE '2026-07-01' AS INTEGER) AS days_left,
  (SELECT count(*) FROM service_tasks t WHERE t.status = 'completed' AND t.assigned_specialist_id = sp.id) AS n_assigned,
  (SELECT count(*) FROM service_tasks t WHERE t.status = 'completed' AND t.assigned_specialist_id = sp.id
     AND t.date_end > sp.contract_end) AS n_after_end
FROM specialists sp
WHERE sp.contract_status = 'active' AND sp.contract_end BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
