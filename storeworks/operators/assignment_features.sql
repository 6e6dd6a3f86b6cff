WITH t AS (
  SELECT id, store_id, assigned_specialist_id AS specialist, epoch_us(sent_to_office_at) AS sent,
         epoch_us(assigned_at) AS assigned, epoch_us(closed_at) AS closed, epoch_us(cancelled_at) AS cancelled
  FROM service_tasks),
a AS (SELECT * FROM t WHERE specialist IS NOT NULL AND assigned IS NOT NULL),
work AS (
  SELECT a.id, count(*) AS n, count(*) FILTER (e.closed < a.assigned) AS n_done,
         count(*) FILTER (e.closed < a.assigned AND e.store_id = a.store_id) AS n_done_here,
         sum(e.closed - e.assigned) FILTER (e.closed < a.assigned) AS worked
  FROM a JOIN a e ON e.specialist = a.specialist AND e.assigned < a.assigned GROUP BY a.id),
queue AS (
  SELECT a.id, count(*) AS n
  FROM a JOIN t o ON o.store_id = a.store_id AND o.id <> a.id AND o.sent < a.assigned
    AND coalesce(o.assigned >= a.assigned, true) AND coalesce(o.cancelled >= a.assigned, true)
  GROUP BY a.id)
SELECT a.id AS task_id, (a.assigned - a.sent) / 3.6e9 AS wait_hours, coalesce(w.n_done, 0) AS n_done,
       coalesce(w.n_done_here, 0) AS n_done_here, w.worked / 3.6e9 / w.n_done AS mean_done_hours,
       coalesce(w.n - w.n_done, 0) AS n_open, coalesce(q.n, 0) AS n_waiting,
       (a.closed - a.assigned) / 3.6e9 AS close_hours
FROM a LEFT JOIN work w ON w.id = a.id LEFT JOIN queue q ON q.id = a.id
