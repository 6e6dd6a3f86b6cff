-- Recruitment requests opened for tasks no eligible specialist can take.
WITH pool AS (
  SELECT DISTINCT specialization_id, lower(regexp_replace(region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region FROM specialists
  WHERE contract_status = 'active' AND is_available = TRUE AND region IS NOT NULL
), j AS (
  SELECT c.cmd_id, c.task_id, c."at",
    CASE WHEN t.id IS NULL THEN 'unknown_target'
         WHEN NOT coalesce(u.role = 'office_manager', FALSE) THEN 'wrong_actor'
         WHEN NOT coalesce(t.status = 'in_progress', FALSE) THEN 'wrong_status'
         WHEN c."at" IS NULL OR c.specialization_id NOT IN (SELECT id FROM specializations WHERE id IS NOT NULL)
              OR c.specialization_id IS NULL THEN 'invalid_payload'
         WHEN EXISTS (SELECT 1 FROM pool p WHERE p.specialization_id = c.specialization_id
                      AND p.region = lower(regexp_replace(s.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))) THEN 'candidate_exists'
    END AS r0
  FROM request_commands c
  LEFT JOIN service_tasks t ON t.id = c.task_id
  LEFT JOIN stores s ON s.id = t.store_id
  LEFT JOIN users u ON u.id = c.actor_id
  WHERE c.kind = 'open'
), k AS (
  SELECT *, row_number() OVER (PARTITION BY task_id, r0 IS NULL ORDER BY "at", cmd_id) AS rn FROM j
), r AS (
  SELECT *, CASE WHEN r0 IS NULL AND rn > 1 THEN 'superseded' ELSE r0 END AS reason FROM k
), ok AS (
  SELECT cmd_id, (SELECT coalesce(max(id), 0) FROM recruitment_requests) + row_number() OVER (ORDER BY "at", cmd_id) AS request_id
  FROM r WHERE reason IS NULL
)
SELECT r.cmd_id, r.task_id, CASE WHEN r.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, r.reason, ok.request_id
FROM r LEFT JOIN ok USING (cmd_id)
