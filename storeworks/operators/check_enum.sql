-- Values outside their enum domain.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id AS row_id, 'enum' AS rule, 'role' AS column_name, role AS value
  FROM users WHERE role NOT IN ('store_manager', 'office_manager', 'hr_specialist')
  UNION ALL SELECT 'specialists', id, 'enum', 'contract_status', contract_status FROM specialists
  WHERE contract_status NOT IN ('active', 'expired', 'terminated')
  UNION ALL SELECT 'service_tasks', id, 'enum', 'status', status FROM service_tasks
  WHERE status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
  UNION ALL SELECT 'task_status_history', id, 'enum', 'old_status', old_status FROM task_status_history
  WHERE old_status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
  UNION ALL SELECT 'task_status_history', id, 'enum', 'new_status', new_status FROM task_status_history
  WHERE new_status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
  UNION ALL SELECT 'recruitment_requests', id, 'enum', 'status', status FROM recruitment_requests
  WHERE status NOT IN ('new', 'in_progress', 'completed')
)
