-- Requests that block deleting tasks cancelled before 2025.
SELECT DISTINCT 'service_tasks' AS parent_table, t.id AS parent_id,
       'recruitment_requests' AS child_table, r.id AS child_id, 'task_id' AS column_name
FROM service_tasks t JOIN recruitment_requests r ON r.task_id = t.id
WHERE t.status = 'cancelled' AND t.cancelled_at < TIMESTAMP '2025-01-01 00:00:00'
