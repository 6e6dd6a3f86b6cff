-- Track record of every specialist.
WITH t AS (
  SELECT t.assigned_specialist_id AS specialist_id, t.store_id, t.status, t.date_end, t.assigned_at, t.closed_at,
    lower(regexp_replace(s.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS store_region
  FROM service_tasks t LEFT JOIN stores s ON s.id = t.store_id
  WHERE t.assigned_specialist_id IS NOT NULL
), sp AS (
  SELECT id AS specialist_id, specialization_id,
    lower(regexp_replace(region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS spec_region
  FROM specialists
), per AS (
  SELECT t.specialist_id, count(*) AS n_assigned,
    count(*) FILTER (WHERE t.status = 'closed') AS n_closed,
    count(*) FILTER (WHERE t.status = 'closed' AND CAST(t.closed_at AS DATE) <= t.date_end) AS n_closed_on_time,
    avg(CASE WHEN t.status = 'closed' AND t.closed_at >= t.assigned_at
             THEN (epoch_us(t.closed_at) - epoch_us(t.assigned_at)) / 3600000000.0 END) AS mean_close_hours,
    count(DISTINCT t.store_id) AS n_stores,
    count(*) FILTER (WHERE t.store_region <> sp.spec_region) AS n_other_region
  FROM t JOIN sp USING (specialist_id) GROUP BY 1
)
SELECT sp.specialist_id, sp.specialization_id, coalesce(n_assigned, 0) AS n_assigned,
  coalesce(n_closed, 0) AS n_closed, coalesce(n_closed_on_time, 0) AS n_closed_on_time, mean_close_hours,
  coalesce(n_stores, 0) AS n_stores, coalesce(n_other_region, 0) AS n_other_region
FROM sp LEFT JOIN per USING (specialist_id)
