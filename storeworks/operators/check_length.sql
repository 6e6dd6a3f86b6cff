-- Text over its character limit once trailing spaces are removed.
WITH limits(table_name, column_name, lim) AS (VALUES
  ('stores', 'name', 150), ('stores', 'address', 300), ('stores', 'region', 100),
  ('users', 'username', 50), ('users', 'email', 100), ('users', 'password_hash', 255),
  ('users', 'first_name', 50), ('users', 'last_name', 50), ('users', 'phone', 20),
  ('specializations', 'name', 150),
  ('specialists', 'first_name', 50), ('specialists', 'last_name', 50), ('specialists', 'patronymic', 50),
  ('specialists', 'phone', 20), ('specialists', 'email', 100), ('specialists', 'region', 100),
  ('service_tasks', 'title', 300), ('recruitment_requests', 'region', 100)),
vals AS (
  SELECT 'stores' AS table_name, id, 'name' AS column_name, name AS v FROM stores
  UNION ALL SELECT 'stores', id, 'address', address FROM stores
  UNION ALL SELECT 'stores', id, 'region', region FROM stores
  UNION ALL SELECT 'users', id, 'username', username FROM users
  UNION ALL SELECT 'users', id, 'email', email FROM users
  UNION ALL SELECT 'users', id, 'password_hash', password_hash FROM users
  UNION ALL SELECT 'users', id, 'first_name', first_name FROM users
  UNION ALL SELECT 'users', id, 'last_name', last_name FROM users
  UNION ALL SELECT 'users', id, 'phone', phone FROM users
  UNION ALL SELECT 'specializations', id, 'name', name FROM specializations
  UNION ALL SELECT 'specialists', id, 'first_name', first_name FROM specialists
  UNION ALL SELECT 'specialists', id, 'last_name', last_name FROM specialists
  UNION ALL SELECT 'specialists', id, 'patronymic', patronymic FROM specialists
  UNION ALL SELECT 'specialists', id, 'phone', phone FROM specialists
  UNION ALL SELECT 'specialists', id, 'email', email FROM specialists
  UNION ALL SELECT 'specialists', id, 'region', region FROM specialists
  UNION ALL SELECT 'service_tasks', id, 'title', title FROM service_tasks
  UNION ALL SELECT 'recruitment_requests', id, 'region', region FROM recruitment_requests)
SELECT DISTINCT v.table_name, v.id AS row_id, 'length' AS rule, v.column_name,
       CAST(length(v.v) AS INTEGER) AS length
FROM vals v JOIN limits l USING (table_name, column_name)
WHERE length(rtrim(v.v)) > l.lim
