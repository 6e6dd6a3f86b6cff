WITH log AS (SELECT DISTINCT * FROM task_status_history WHERE changed_at IS NOT NULL),
last AS (
  SELECT task_id, arg_max(new_status, (changed_at, id)) AS status,
         max(changed_at) FILTER (new_status = 'in_progress') AS sent, max(changed_at) FILTER (new_status = 'completed') AS assigned,
         max(changed_at) FILTER (new_status = 'closed') AS closed, max(changed_at) FILTER (new_status = 'cancelled') AS cancelled
  FROM log GROUP BY task_id),
place AS (SELECT * FROM (VALUES ('new', 1), ('in_progress', 2), ('completed', 3), ('closed', 4), ('cancelled', 4)) v(status, n)),
new AS (
  SELECT t.id, CASE WHEN b.n > coalesce(a.n, 0) THEN l.status ELSE t.status END AS status,
         coalesce(sent, sent_to_office_at) AS sent, coalesce(assigned, assigned_at) AS assigned,
         coalesce(closed, closed_at) AS closed, coalesce(cancelled, cancelled_at) AS cancelled
  FROM service_tasks t LEFT JOIN last l ON l.task_id = t.id
  LEFT JOIN place a ON a.status = t.status LEFT JOIN place b ON b.status = l.status)
SELECT n.id AS task_id, n.status, sent AS sent_to_office_at, assigned AS assigned_at, closed AS closed_at, cancelled AS cancelled_at,
       list_filter([CASE WHEN assigned IS DISTINCT FROM t.assigned_at THEN 'assigned_at' END,
                    CASE WHEN cancelled IS DISTINCT FROM t.cancelled_at THEN 'cancelled_at' END,
                    CASE WHEN closed IS DISTINCT FROM t.closed_at THEN 'closed_at' END,
                    CASE WHEN sent IS DISTINCT FROM t.sent_to_office_at THEN 'sent_to_office_at' END,
                    CASE WHEN n.status IS DISTINCT FROM t.status THEN 'status' END], lambda x: x IS NOT NULL) AS changed_fields
FROM new n JOIN service_tasks t ON t.id = n.id
