-- Same store, same normalised title, overlapping planned dates.
WITH t AS (
  SELECT id, store_id, date_start, date_end,
    regexp_replace(regexp_replace(lower(nfc_normalize(title)), '[ \t\n\r\f]+', ' ', 'g'), '^ | $', '', 'g') AS title_norm
  FROM service_tasks WHERE status IS DISTINCT FROM 'cancelled'
)
SELECT a.store_id, a.id AS task_a, b.id AS task_b, a.title_norm
FROM t a JOIN t b ON a.store_id = b.store_id AND a.title_norm = b.title_norm AND a.id < b.id
 AND a.date_start <= b.date_end AND b.date_start <= a.date_end
WHERE a.title_norm IS NOT NULL AND a.title_norm <> ''
