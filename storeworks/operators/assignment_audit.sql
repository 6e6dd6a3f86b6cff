-- Assignments outside the store's region or the contract period.
SELECT t.id AS task_id, sp.id AS specialist_id,
  lower(regexp_replace(s.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) <> lower(regexp_replace(sp.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS other_region,
  coalesce(t.date_start < sp.contract_start, FALSE) OR coalesce(t.date_end > sp.contract_end, FALSE) AS outside_contract
FROM service_tasks t JOIN specialists sp ON sp.id = t.assigned_specialist_id
JOIN stores s ON s.id = t.store_id
