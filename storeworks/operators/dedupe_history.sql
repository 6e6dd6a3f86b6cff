-- The status log with exact copies collapsed.
SELECT DISTINCT * FROM task_status_history
