-- Orphans on the sixteen foreign keys.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id AS row_id, 'foreign_key' AS rule, 'store_id' AS column_name, store_id AS value
  FROM users WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
  UNION ALL SELECT 'specialists', id, 'foreign_key', 'specialization_id', specialization_id FROM specialists
  WHERE specialization_id IS NOT NULL AND specialization_id NOT IN (SELECT id FROM specializations WHERE id IS NOT NULL)
  UNION ALL SELECT 'specialists', id, 'foreign_key', 'added_by', added_by FROM specialists
  WHERE added_by IS NOT NULL AND added_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'store_id', store_id FROM service_tasks
  WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
  UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'assigned_specialist_id', assigned_specialist_id FROM service_tasks
  WHERE assigned_specialist_id IS NOT NULL AND assigned_specialist_id NOT IN (SELECT id FROM specialists WHERE id IS NOT NULL)
  UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'created_by', created_by FROM service_tasks
  WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'assigned_by', assigned_by FROM service_tasks
  WHERE assigned_by IS NOT NULL AND assigned_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'closed_by', closed_by FROM service_tasks
  WHERE closed_by IS NOT NULL AND closed_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'cancelled_by', cancelled_by FROM service_tasks
  WHERE cancelled_by IS NOT NULL AND cancelled_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'task_status_history', id, 'foreign_key', 'task_id', task_id FROM task_status_history
  WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT id FROM service_tasks WHERE id IS NOT NULL)
  UNION ALL SELECT 'task_status_history', id, 'foreign_key', 'changed_by', changed_by FROM task_status_history
  WHERE changed_by IS NOT NULL AND changed_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'task_id', task_id FROM recruitment_requests
  WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT id FROM service_tasks WHERE id IS NOT NULL)
  UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'specialization_id', specialization_id FROM recruitment_requests
  WHERE specialization_id IS NOT NULL AND specialization_id NOT IN (SELECT id FROM specializations WHERE id IS NOT NULL)
  UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'created_by', created_by FROM recruitment_requests
  WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'assigned_to', assigned_to FROM recruitment_requests
  WHERE assigned_to IS NOT NULL AND assigned_to NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'found_specialist_id', found_specialist_id FROM recruitment_requests
  WHERE found_specialist_id IS NOT NULL AND found_specialist_id NOT IN (SELECT id FROM specialists WHERE id IS NOT NULL)
)
