-- HR accepting and completing recruitment requests.
WITH j AS (
  SELECT c.cmd_id, c.request_id, c.kind, c."at",
    CASE WHEN r.id IS NULL THEN 'unknown_target'
         WHEN NOT coalesce(u.role = 'hr_specialist', FALSE) THEN 'wrong_actor'
         WHEN NOT coalesce(r.status = CASE WHEN c.kind = 'accept' THEN 'new' ELSE 'in_progress' END, FALSE) THEN 'wrong_status'
         WHEN c.kind = 'complete' AND (c.found_specialist_id IS NULL
              OR c.found_specialist_id NOT IN (SELECT id FROM specialists WHERE id IS NOT NULL)) THEN 'invalid_payload'
    END AS r0
  FROM request_commands c
  LEFT JOIN recruitment_requests r ON r.id = c.request_id
  LEFT JOIN users u ON u.id = c.actor_id
  WHERE c.kind IN ('accept', 'complete')
), k AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, kind, r0 IS NULL ORDER BY "at", cmd_id) AS rn FROM j
)
SELECT cmd_id, request_id, CASE WHEN r0 IS NULL AND rn = 1 THEN 'accepted' ELSE 'rejected' END AS outcome,
  CASE WHEN r0 IS NULL AND rn > 1 THEN 'superseded' ELSE r0 END AS reason
FROM k
