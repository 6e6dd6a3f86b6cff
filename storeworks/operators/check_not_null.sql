-- NULLs in required columns of the seven tables.
SELECT DISTINCT * FROM (
  SELECT 'stores' AS table_name, id AS row_id, 'not_null' AS rule, c AS column_name
  FROM stores, (VALUES ('id'), ('name')) v(c)
  WHERE (c = 'id' AND id IS NULL) OR (c = 'name' AND name IS NULL)
  UNION ALL
  SELECT 'users', id, 'not_null', c FROM users,
    (VALUES ('id'), ('username'), ('email'), ('password_hash'), ('first_name'), ('last_name'), ('role')) v(c)
  WHERE (c = 'id' AND id IS NULL) OR (c = 'username' AND username IS NULL)
     OR (c = 'email' AND email IS NULL) OR (c = 'password_hash' AND password_hash IS NULL)
     OR (c = 'first_name' AND first_name IS NULL) OR (c = 'last_name' AND last_name IS NULL)
     OR (c = 'role' AND role IS NULL)
  UNION ALL
  SELECT 'specializations', id, 'not_null', c FROM specializations, (VALUES ('id'), ('name')) v(c)
  WHERE (c = 'id' AND id IS NULL) OR (c = 'name' AND name IS NULL)
  UNION ALL
  SELECT 'specialists', id, 'not_null', c FROM specialists,
    (VALUES ('id'), ('first_name'), ('last_name'), ('specialization_id')) v(c)
  WHERE (c = 'id' AND id IS NULL) OR (c = 'first_name' AND first_name IS NULL)
     OR (c = 'last_name' AND last_name IS NULL) OR (c = 'specialization_id' AND specialization_id IS NULL)
  UNION ALL
  SELECT 'service_tasks', id, 'not_null', c FROM service_tasks,
    (VALUES ('id'), ('title'), ('store_id'), ('date_start'), ('date_end'), ('created_by')) v(c)
  WHERE (c = 'id' AND id IS NULL) OR (c = 'title' AND title IS NULL)
     OR (c = 'store_id' AND store_id IS NULL) OR (c = 'date_start' AND date_start IS NULL)
     OR (c = 'date_end' AND date_end IS NULL) OR (c = 'created_by' AND created_by IS NULL)
  UNION ALL
  SELECT 'task_status_history', id, 'not_null', c FROM task_status_history,
    (VALUES ('id'), ('task_id'), ('new_status'), ('changed_by')) v(c)
  WHERE (c = 'id' AND id IS NULL) OR (c = 'task_id' AND task_id IS NULL)
     OR (c = 'new_status' AND new_status IS NULL) OR (c = 'changed_by' AND changed_by IS NULL)
  UNION ALL
  SELECT 'recruitment_requests', id, 'not_null', c FROM recruitment_requests,
    (VALUES ('id'), ('task_id'), ('specialization_id'), ('created_by')) v(c)
  WHERE (c = 'id' AND id IS NULL) OR (c = 'task_id' AND task_id IS NULL)
     OR (c = 'specialization_id' AND specialization_id IS NULL) OR (c = 'created_by' AND created_by IS NULL)
)
