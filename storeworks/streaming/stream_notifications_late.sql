WITH events AS (
  SELECT *, CASE WHEN history_id IS NULL THEN CASE WHEN request_id IS NOT NULL THEN 'request_opened' END
                 WHEN old_status = 'new' AND new_status = 'in_progress' THEN 'task_sent'
                 WHEN old_status = 'in_progress' AND new_status = 'cancelled' THEN 'task_cancelled' END AS kind,
         coalesce(history_id, request_id) AS source_id
  FROM live_feed WHERE occurred_at IS NOT NULL)
SELECT kind, CASE kind WHEN 'request_opened' THEN 'hr_specialist' ELSE 'office_manager' END AS recipient_role, source_id, task_id,
       (SELECT store_id FROM service_tasks t WHERE t.id = e.task_id) AS store_id, occurred_at AS at, arrived_at AS emitted_at
FROM events e WHERE kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, source_id ORDER BY arrived_at, delivery_id) = 1
