-- Visibility for users 1, 2, 41 and every store manager whose id ends in 7.
WITH viewers AS (
  SELECT id AS viewer_id, role, store_id FROM users
  WHERE id IN (1, 2, 41) OR (id % 10 = 7 AND role = 'store_manager')
)
SELECT v.viewer_id, t.id AS task_id, v.role
FROM viewers v JOIN service_tasks t ON v.role = 'store_manager' AND t.store_id = v.store_id
UNION ALL
SELECT v.viewer_id, t.id, v.role
FROM viewers v JOIN service_tasks t ON v.role = 'office_manager' AND t.sent_to_office_at IS NOT NULL
UNION ALL
SELECT v.viewer_id, t.id, v.role
FROM viewers v JOIN service_tasks t ON v.role = 'hr_specialist' AND t.sent_to_office_at IS NOT NULL
WHERE EXISTS (SELECT 1 FROM recruitment_requests r WHERE r.task_id = t.id)
