-- Accepted HR submissions with new specialist ids.
WITH ok AS (
  SELECT i.* FROM specialist_intake i
  WHERE i.submitted_by IN (SELECT id FROM users WHERE role = 'hr_specialist')
    AND i.first_name IS NOT NULL AND i.last_name IS NOT NULL
    AND length(rtrim(i.first_name)) <= 50 AND length(rtrim(i.last_name)) <= 50
    AND i.specialization_id IN (SELECT id FROM specializations WHERE id IS NOT NULL)
    AND (i.contract_status IS NULL OR i.contract_status IN ('active', 'expired', 'terminated'))
)
SELECT intake_id,
  (SELECT coalesce(max(id), 0) FROM specialists) + row_number() OVER (ORDER BY submitted_at NULLS LAST, intake_id) AS specialist_id,
  coalesce(contract_status, 'active') AS contract_status, coalesce(is_available, TRUE) AS is_available,
  submitted_by AS added_by, submitted_at AS created_at
FROM ok
