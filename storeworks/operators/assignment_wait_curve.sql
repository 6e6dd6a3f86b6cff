WITH seen AS (
  SELECT specialization_id, sent_to_office_at AS sent, assigned_at <= TIMESTAMP '2026-07-01' AS hit,
         CASE WHEN assigned_at <= TIMESTAMP '2026-07-01' THEN assigned_at
              WHEN cancelled_at <= TIMESTAMP '2026-07-01' THEN cancelled_at ELSE TIMESTAMP '2026-07-01' END AS until
  FROM service_tasks t JOIN (SELECT DISTINCT * FROM task_needs) n ON n.task_id = t.id
  WHERE sent_to_office_at <= TIMESTAMP '2026-07-01'),
waits AS (SELECT specialization_id, hit, epoch_us(until) - epoch_us(sent) AS us FROM seen WHERE until >= sent),
whole AS (SELECT specialization_id, hit, CAST(us // 86400000000 AS INTEGER) AS days FROM waits),
hits AS (SELECT specialization_id, days, count(*) AS n_assigned FROM whole WHERE hit GROUP BY ALL),
risk AS (
  SELECT h.specialization_id, h.days, count(*) AS n_waiting, h.n_assigned
  FROM hits h JOIN whole w ON w.specialization_id = h.specialization_id AND w.days >= h.days GROUP BY ALL)
SELECT a.specialization_id, a.days, a.n_waiting, a.n_assigned, product(1 - b.n_assigned / b.n_waiting) AS share_waiting
FROM risk a JOIN risk b ON a.specialization_id = b.specialization_id AND b.days <= a.days GROUP BY ALL
