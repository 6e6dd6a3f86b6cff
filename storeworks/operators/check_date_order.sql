-- Tasks ending before they start.
SELECT DISTINCT id AS task_id, date_start, date_end, CAST(date_start - date_end AS INTEGER) AS days
FROM service_tasks WHERE date_end < date_start
