-- Rows sharing a unique value with a different distinct row.
WITH
  s AS (SELECT DISTINCT * FROM stores), u AS (SELECT DISTINCT * FROM users),
  z AS (SELECT DISTINCT * FROM specializations), sp AS (SELECT DISTINCT * FROM specialists),
  t AS (SELECT DISTINCT * FROM service_tasks), h AS (SELECT DISTINCT * FROM task_status_history),
  r AS (SELECT DISTINCT * FROM recruitment_requests)
SELECT DISTINCT * FROM (
  SELECT 'stores' AS table_name, id AS row_id, 'unique' AS rule, 'id' AS column_name FROM s
  WHERE id IN (SELECT id FROM s WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'users', id, 'unique', 'id' FROM u
  WHERE id IN (SELECT id FROM u WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'users', id, 'unique', 'username' FROM u
  WHERE username IN (SELECT username FROM u WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)
  UNION ALL SELECT 'users', id, 'unique', 'email' FROM u
  WHERE email IN (SELECT email FROM u WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'specializations', id, 'unique', 'id' FROM z
  WHERE id IN (SELECT id FROM z WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'specializations', id, 'unique', 'name' FROM z
  WHERE name IN (SELECT name FROM z WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
  UNION ALL SELECT 'specialists', id, 'unique', 'id' FROM sp
  WHERE id IN (SELECT id FROM sp WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'service_tasks', id, 'unique', 'id' FROM t
  WHERE id IN (SELECT id FROM t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'task_status_history', id, 'unique', 'id' FROM h
  WHERE id IN (SELECT id FROM h WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'recruitment_requests', id, 'unique', 'id' FROM r
  WHERE id IN (SELECT id FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
)
