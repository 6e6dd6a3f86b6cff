WITH booked AS (
  SELECT * FROM service_tasks
  WHERE status = 'completed' AND assigned_specialist_id IS NOT NULL AND date_end >= date_start),
risky AS (
  SELECT b.id, b.assigned_specialist_id, b.store_id, b.date_start, b.date_end,
         CASE WHEN s.id IS NULL THEN 'missing' WHEN s.contract_status IS DISTINCT FROM 'active' THEN 'not_active'
              WHEN s.contract_end < b.date_end THEN 'contract_ends' END AS reason
  FROM booked b LEFT JOIN specialists s ON s.id = b.assigned_specialist_id WHERE b.date_end >= DATE '2026-07-01'),
fits AS (
  SELECT r.id, p.id AS replacement_id
  FROM risky r JOIN (SELECT DISTINCT * FROM task_needs) n ON n.task_id = r.id JOIN stores st ON st.id = r.store_id
  JOIN specialists p ON p.specialization_id = n.specialization_id AND lower(trim(p.region, E' \t\n\r')) = lower(trim(st.region, E' \t\n\r'))
  WHERE r.reason IS NOT NULL AND p.contract_status = 'active' AND p.is_available
    AND coalesce(p.contract_start <= r.date_start, true) AND coalesce(p.contract_end >= r.date_end, true)
    AND NOT EXISTS (SELECT 1 FROM booked o WHERE o.assigned_specialist_id = p.id AND o.id <> r.id
                    AND o.date_start <= r.date_end AND o.date_end >= r.date_start))
SELECT r.id AS task_id, r.assigned_specialist_id AS specialist_id, r.reason, f.replacement_id
FROM risky r LEFT JOIN fits f ON f.id = r.id WHERE r.reason IS NOT NULL
