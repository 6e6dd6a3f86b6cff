-- Cancellations per store with the most common reason.
WITH r AS (
  SELECT store_id, regexp_replace(cancel_reason, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS reason, count(*) AS n
  FROM service_tasks WHERE status = 'cancelled' AND cancel_reason IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT store_id, arg_min(reason, (-n, reason)) AS top_reason FROM r GROUP BY 1
)
SELECT t.store_id, count(*) AS n_tasks,
  count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled,
  count(*) FILTER (WHERE status = 'cancelled' AND sent_to_office_at IS NULL) AS n_cancelled_draft,
  CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / count(*) AS cancel_rate,
  any_value(top.top_reason) AS top_reason
FROM service_tasks t LEFT JOIN top USING (store_id)
GROUP BY t.store_id
