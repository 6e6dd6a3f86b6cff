-- Tasks still active: new or in progress.
SELECT id, status, store_id, title FROM service_tasks WHERE status IN ('new', 'in_progress')
