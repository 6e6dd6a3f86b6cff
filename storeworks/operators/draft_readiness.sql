-- Readiness of each draft and its missing required fields.
WITH d AS (
  SELECT id,
    concat_ws(',',
      CASE WHEN title IS NULL OR regexp_replace(title, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') = '' THEN 'title' END,
      CASE WHEN store_id IS NULL THEN 'store_id' END,
      CASE WHEN date_start IS NULL THEN 'date_start' END,
      CASE WHEN date_end IS NULL THEN 'date_end' END,
      CASE WHEN created_by IS NULL THEN 'created_by' END) AS missing
  FROM service_tasks WHERE status = 'new'
)
SELECT id AS task_id, missing = '' AS is_ready, missing AS missing_fields FROM d
