-- Violations per table, rule and column, with each table's distinct rows.
WITH v AS (
  SELECT table_name, row_id, rule, column_name FROM (
    SELECT 'stores' AS table_name, id AS row_id, 'not_null' AS rule, 'name' AS column_name FROM stores WHERE name IS NULL
    UNION ALL SELECT 'stores', id, 'not_null', 'id' FROM stores WHERE id IS NULL
    UNION ALL SELECT 'users', id, 'not_null', c FROM users, (VALUES ('id'), ('username'), ('email'), ('password_hash'), ('first_name'), ('last_name'), ('role')) x(c)
      WHERE (c = 'id' AND id IS NULL) OR (c = 'username' AND username IS NULL) OR (c = 'email' AND email IS NULL)
         OR (c = 'password_hash' AND password_hash IS NULL) OR (c = 'first_name' AND first_name IS NULL)
         OR (c = 'last_name' AND last_name IS NULL) OR (c = 'role' AND role IS NULL)
    UNION ALL SELECT 'specializations', id, 'not_null', c FROM specializations, (VALUES ('id'), ('name')) x(c)
      WHERE (c = 'id' AND id IS NULL) OR (c = 'name' AND name IS NULL)
    UNION ALL SELECT 'specialists', id, 'not_null', c FROM specialists, (VALUES ('id'), ('first_name'), ('last_name'), ('specialization_id')) x(c)
      WHERE (c = 'id' AND id IS NULL) OR (c = 'first_name' AND first_name IS NULL) OR (c = 'last_name' AND last_name IS NULL)
         OR (c = 'specialization_id' AND specialization_id IS NULL)
    UNION ALL SELECT 'service_tasks', id, 'not_null', c FROM service_tasks, (VALUES ('id'), ('title'), ('store_id'), ('date_start'), ('date_end'), ('created_by')) x(c)
      WHERE (c = 'id' AND id IS NULL) OR (c = 'title' AND title IS NULL) OR (c = 'store_id' AND store_id IS NULL)
         OR (c = 'date_start' AND date_start IS NULL) OR (c = 'date_end' AND date_end IS NULL) OR (c = 'created_by' AND created_by IS NULL)
    UNION ALL SELECT 'task_status_history', id, 'not_null', c FROM task_status_history, (VALUES ('id'), ('task_id'), ('new_status'), ('changed_by')) x(c)
      WHERE (c = 'id' AND id IS NULL) OR (c = 'task_id' AND task_id IS NULL) OR (c = 'new_status' AND new_status IS NULL) OR (c = 'changed_by' AND changed_by IS NULL)
    UNION ALL SELECT 'recruitment_requests', id, 'not_null', c FROM recruitment_requests, (VALUES ('id'), ('task_id'), ('specialization_id'), ('created_by')) x(c)
      WHERE (c = 'id' AND id IS NULL) OR (c = 'task_id' AND task_id IS NULL) OR (c = 'specialization_id' AND specialization_id IS NULL) OR (c = 'created_by' AND created_by IS NULL)
    -- unique
    UNION ALL SELECT 'users', id, 'unique', 'username' FROM (SELECT DISTINCT * FROM users) u
      WHERE username IN (SELECT username FROM (SELECT DISTINCT * FROM users) GROUP BY username HAVING count(*) > 1)
    UNION ALL SELECT 'users', id, 'unique', 'email' FROM (SELECT DISTINCT * FROM users) u
      WHERE email IN (SELECT email FROM (SELECT DISTINCT * FROM users) GROUP BY email HAVING count(*) > 1)
    UNION ALL SELECT 'specializations', id, 'unique', 'name' FROM (SELECT DISTINCT * FROM specializations) z
      WHERE name IN (SELECT name FROM (SELECT DISTINCT * FROM specializations) GROUP BY name HAVING count(*) > 1)
    UNION ALL SELECT 'stores', id, 'unique', 'id' FROM (SELECT DISTINCT * FROM stores)
      WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM stores) GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'users', id, 'unique', 'id' FROM (SELECT DISTINCT * FROM users)
      WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM users) GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'specializations', id, 'unique', 'id' FROM (SELECT DISTINCT * FROM specializations)
      WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM specializations) GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'specialists', id, 'unique', 'id' FROM (SELECT DISTINCT * FROM specialists)
      WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM specialists) GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'service_tasks', id, 'unique', 'id' FROM (SELECT DISTINCT * FROM service_tasks)
      WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM service_tasks) GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'task_status_history', id, 'unique', 'id' FROM (SELECT DISTINCT * FROM task_status_history)
      WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM task_status_history) GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'recruitment_requests', id, 'unique', 'id' FROM (SELECT DISTINCT * FROM recruitment_requests)
      WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM recruitment_requests) GROUP BY id HAVING count(*) > 1)
    -- enum
    UNION ALL SELECT 'users', id, 'enum', 'role' FROM users WHERE role NOT IN ('store_manager', 'office_manager', 'hr_specialist')
    UNION ALL SELECT 'specialists', id, 'enum', 'contract_status' FROM specialists WHERE contract_status NOT IN ('active', 'expired', 'terminated')
    UNION ALL SELECT 'service_tasks', id, 'enum', 'status' FROM service_tasks WHERE status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
    UNION ALL SELECT 'task_status_history', id, 'enum', 'old_status' FROM task_status_history WHERE old_status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
    UNION ALL SELECT 'task_status_history', id, 'enum', 'new_status' FROM task_status_history WHERE new_status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
    UNION ALL SELECT 'recruitment_requests', id, 'enum', 'status' FROM recruitment_requests WHERE status NOT IN ('new', 'in_progress', 'completed')
    -- length
    UNION ALL SELECT 'stores', id, 'length', 'name' FROM stores WHERE length(rtrim(name)) > 150
    UNION ALL SELECT 'stores', id, 'length', 'address' FROM stores WHERE length(rtrim(address)) > 300
    UNION ALL SELECT 'stores', id, 'length', 'region' FROM stores WHERE length(rtrim(region)) > 100
    UNION ALL SELECT 'users', id, 'length', 'username' FROM users WHERE length(rtrim(username)) > 50
    UNION ALL SELECT 'users', id, 'length', 'email' FROM users WHERE length(rtrim(email)) > 100
    UNION ALL SELECT 'users', id, 'length', 'password_hash' FROM users WHERE length(rtrim(password_hash)) > 255
    UNION ALL SELECT 'users', id, 'length', 'first_name' FROM users WHERE length(rtrim(first_name)) > 50
    UNION ALL SELECT 'users', id, 'length', 'last_name' FROM users WHERE length(rtrim(last_name)) > 50
    UNION ALL SELECT 'users', id, 'length', 'phone' FROM users WHERE length(rtrim(phone)) > 20
    UNION ALL SELECT 'specializations', id, 'length', 'name' FROM specializations WHERE length(rtrim(name)) > 150
    UNION ALL SELECT 'specialists', id, 'length', 'first_name' FROM specialists WHERE length(rtrim(first_name)) > 50
    UNION ALL SELECT 'specialists', id, 'length', 'last_name' FROM specialists WHERE length(rtrim(last_name)) > 50
    UNION ALL SELECT 'specialists', id, 'length', 'patronymic' FROM specialists WHERE length(rtrim(patronymic)) > 50
    UNION ALL SELECT 'specialists', id, 'length', 'phone' FROM specialists WHERE length(rtrim(phone)) > 20
    UNION ALL SELECT 'specialists', id, 'length', 'email' FROM specialists WHERE length(rtrim(email)) > 100
    UNION ALL SELECT 'specialists', id, 'length', 'region' FROM specialists WHERE length(rtrim(region)) > 100
    UNION ALL SELECT 'service_tasks', id, 'length', 'title' FROM service_tasks WHERE length(rtrim(title)) > 300
    UNION ALL SELECT 'recruitment_requests', id, 'length', 'region' FROM recruitment_requests WHERE length(rtrim(region)) > 100
    -- foreign keys
    UNION ALL SELECT 'users', id, 'foreign_key', 'store_id' FROM users WHERE store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
    UNION ALL SELECT 'specialists', id, 'foreign_key', 'specialization_id' FROM specialists WHERE specialization_id NOT IN (SELECT id FROM specializations WHERE id IS NOT NULL)
    UNION ALL SELECT 'specialists', id, 'foreign_key', 'added_by' FROM specialists WHERE added_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
    UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'store_id' FROM service_tasks WHERE store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
    UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'assigned_specialist_id' FROM service_tasks WHERE assigned_specialist_id NOT IN (SELECT id FROM specialists WHERE id IS NOT NULL)
    UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'created_by' FROM service_tasks WHERE created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
    UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'assigned_by' FROM service_tasks WHERE assigned_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
    UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'closed_by' FROM service_tasks WHERE closed_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
    UNION ALL SELECT 'service_tasks', id, 'foreign_key', 'cancelled_by' FROM service_tasks WHERE cancelled_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
    UNION ALL SELECT 'task_status_history', id, 'foreign_key', 'task_id' FROM task_status_history WHERE task_id NOT IN (SELECT id FROM service_tasks WHERE id IS NOT NULL)
    UNION ALL SELECT 'task_status_history', id, 'foreign_key', 'changed_by' FROM task_status_history WHERE changed_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
    UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'task_id' FROM recruitment_requests WHERE task_id NOT IN (SELECT id FROM service_tasks WHERE id IS NOT NULL)
    UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'specialization_id' FROM recruitment_requests WHERE specialization_id NOT IN (SELECT id FROM specializations WHERE id IS NOT NULL)
    UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'created_by' FROM recruitment_requests WHERE created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
    UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'assigned_to' FROM recruitment_requests WHERE assigned_to NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
    UNION ALL SELECT 'recruitment_requests', id, 'foreign_key', 'found_specialist_id' FROM recruitment_requests WHERE found_specialist_id NOT IN (SELECT id FROM specialists WHERE id IS NOT NULL)
    -- date order and terminal actor
    UNION ALL SELECT 'service_tasks', id, 'date_order', 'date_end' FROM service_tasks WHERE date_end < date_start
    UNION ALL SELECT 'service_tasks', id, 'terminal_actor', 'closed_by' FROM service_tasks WHERE status = 'closed' AND closed_by IS NULL
    UNION ALL SELECT 'service_tasks', id, 'terminal_actor', 'cancelled_by' FROM service_tasks WHERE status = 'cancelled' AND cancelled_by IS NULL
  )
),
sizes AS (
  SELECT 'stores' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS n
  UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT * FROM users))
  UNION ALL SELECT 'specializations', (SELECT count(*) FROM (SELECT DISTINCT * FROM specializations))
  UNION ALL SELECT 'specialists', (SELECT count(*) FROM (SELECT DISTINCT * FROM specialists))
  UNION ALL SELECT 'service_tasks', (SELECT count(*) FROM (SELECT DISTINCT * FROM service_tasks))
  UNION ALL SELECT 'task_status_history', (SELECT count(*) FROM (SELECT DISTINCT * FROM task_status_history))
  UNION ALL SELECT 'recruitment_requests', (SELECT count(*) FROM (SELECT DISTINCT * FROM recruitment_requests))
)
SELECT v.table_name, v.rule, v.column_name, count(DISTINCT coalesce(CAST(v.row_id AS VARCHAR), '')) AS n_rows,
       any_value(s.n) AS n_table_rows
FROM v JOIN sizes s USING (table_name)
GROUP BY v.table_name, v.rule, v.column_name
