-- Per-table counts of a validated load, parents settled before children.
WITH
z AS (SELECT DISTINCT * FROM specializations),
z_bad AS (
  SELECT id FROM z WHERE id IS NULL OR name IS NULL OR length(rtrim(name)) > 150
    OR id IN (SELECT id FROM z GROUP BY id HAVING count(*) > 1)
    OR name IN (SELECT name FROM z GROUP BY name HAVING count(*) > 1)),
z_ok AS (SELECT * FROM z WHERE NOT EXISTS (SELECT 1 FROM z_bad b WHERE b.id IS NOT DISTINCT FROM z.id)),
s AS (SELECT DISTINCT * FROM stores),
s_bad AS (
  SELECT id FROM s WHERE id IS NULL OR name IS NULL OR length(rtrim(name)) > 150
    OR length(rtrim(address)) > 300 OR length(rtrim(region)) > 100
    OR id IN (SELECT id FROM s GROUP BY id HAVING count(*) > 1)),
s_ok AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM s_bad b WHERE b.id IS NOT DISTINCT FROM s.id)),
u AS (SELECT DISTINCT * FROM users),
u_bad AS (
  SELECT id FROM u WHERE id IS NULL OR username IS NULL OR email IS NULL OR password_hash IS NULL
    OR first_name IS NULL OR last_name IS NULL OR role IS NULL
    OR role NOT IN ('store_manager', 'office_manager', 'hr_specialist')
    OR length(rtrim(username)) > 50 OR length(rtrim(email)) > 100 OR length(rtrim(password_hash)) > 255
    OR length(rtrim(first_name)) > 50 OR length(rtrim(last_name)) > 50 OR length(rtrim(phone)) > 20
    OR id IN (SELECT id FROM u GROUP BY id HAVING count(*) > 1)
    OR username IN (SELECT username FROM u GROUP BY username HAVING count(*) > 1)
    OR email IN (SELECT email FROM u GROUP BY email HAVING count(*) > 1)
    OR (store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM s_ok WHERE id IS NOT NULL))),
u_ok AS (SELECT * FROM u WHERE NOT EXISTS (SELECT 1 FROM u_bad b WHERE b.id IS NOT DISTINCT FROM u.id)),
sp AS (SELECT DISTINCT * FROM specialists),
sp_bad AS (
  SELECT id FROM sp WHERE id IS NULL OR first_name IS NULL OR last_name IS NULL OR specialization_id IS NULL
    OR contract_status NOT IN ('active', 'expired', 'terminated')
    OR length(rtrim(first_name)) > 50 OR length(rtrim(last_name)) > 50 OR length(rtrim(patronymic)) > 50
    OR length(rtrim(phone)) > 20 OR length(rtrim(email)) > 100 OR length(rtrim(region)) > 100
    OR id IN (SELECT id FROM sp GROUP BY id HAVING count(*) > 1)
    OR (specialization_id IS NOT NULL AND specialization_id NOT IN (SELECT id FROM z_ok WHERE id IS NOT NULL))
    OR (added_by IS NOT NULL AND added_by NOT IN (SELECT id FROM u_ok WHERE id IS NOT NULL))),
sp_ok AS (SELECT * FROM sp WHERE NOT EXISTS (SELECT 1 FROM sp_bad b WHERE b.id IS NOT DISTINCT FROM sp.id)),
t AS (SELECT DISTINCT * FROM service_tasks),
t_bad AS (
  SELECT id FROM t WHERE id IS NULL OR title IS NULL OR store_id IS NULL OR date_start IS NULL
    OR date_end IS NULL OR created_by IS NULL
    OR status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
    OR length(rtrim(title)) > 300 OR date_end < date_start
    OR id IN (SELECT id FROM t GROUP BY id HAVING count(*) > 1)
    OR (store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM s_ok WHERE id IS NOT NULL))
    OR (assigned_specialist_id IS NOT NULL AND assigned_specialist_id NOT IN (SELECT id FROM sp_ok WHERE id IS NOT NULL))
    OR (created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM u_ok WHERE id IS NOT NULL))
    OR (assigned_by IS NOT NULL AND assigned_by NOT IN (SELECT id FROM u_ok WHERE id IS NOT NULL))
    OR (closed_by IS NOT NULL AND closed_by NOT IN (SELECT id FROM u_ok WHERE id IS NOT NULL))
    OR (cancelled_by IS NOT NULL AND cancelled_by NOT IN (SELECT id FROM u_ok WHERE id IS NOT NULL))),
t_ok AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM t_bad b WHERE b.id IS NOT DISTINCT FROM t.id)),
h AS (SELECT DISTINCT * FROM task_status_history),
h_bad AS (
  SELECT id FROM h WHERE id IS NULL OR task_id IS NULL OR new_status IS NULL OR changed_by IS NULL
    OR old_status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
    OR new_status NOT IN ('new', 'in_progress', 'completed', 'closed', 'cancelled')
    OR id IN (SELECT id FROM h GROUP BY id HAVING count(*) > 1)
    OR (task_id IS NOT NULL AND task_id NOT IN (SELECT id FROM t_ok WHERE id IS NOT NULL))
    OR (changed_by IS NOT NULL AND changed_by NOT IN (SELECT id FROM u_ok WHERE id IS NOT NULL))),
r AS (SELECT DISTINCT * FROM recruitment_requests),
r_bad AS (
  SELECT id FROM r WHERE id IS NULL OR task_id IS NULL OR specialization_id IS NULL OR created_by IS NULL
    OR status NOT IN ('new', 'in_progress', 'completed') OR length(rtrim(region)) > 100
    OR id IN (SELECT id FROM r GROUP BY id HAVING count(*) > 1)
    OR (task_id IS NOT NULL AND task_id NOT IN (SELECT id FROM t_ok WHERE id IS NOT NULL))
    OR (specialization_id IS NOT NULL AND specialization_id NOT IN (SELECT id FROM z_ok WHERE id IS NOT NULL))
    OR (created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM u_ok WHERE id IS NOT NULL))
    OR (assigned_to IS NOT NULL AND assigned_to NOT IN (SELECT id FROM u_ok WHERE id IS NOT NULL))
    OR (found_specialist_id IS NOT NULL AND found_specialist_id NOT IN (SELECT id FROM sp_ok WHERE id IS NOT NULL))),
counts(table_name, n_read, n_distinct, n_rejected) AS (
  SELECT 'specializations', (SELECT count(*) FROM specializations), (SELECT count(*) FROM z),
    (SELECT count(*) FROM z WHERE EXISTS (SELECT 1 FROM z_bad b WHERE b.id IS NOT DISTINCT FROM z.id))
  UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM s),
    (SELECT count(*) FROM s WHERE EXISTS (SELECT 1 FROM s_bad b WHERE b.id IS NOT DISTINCT FROM s.id))
  UNION ALL SELECT 'users', (SELECT count(*) FROM users), (SELECT count(*) FROM u),
    (SELECT count(*) FROM u WHERE EXISTS (SELECT 1 FROM u_bad b WHERE b.id IS NOT DISTINCT FROM u.id))
  UNION ALL SELECT 'specialists', (SELECT count(*) FROM specialists), (SELECT count(*) FROM sp),
    (SELECT count(*) FROM sp WHERE EXISTS (SELECT 1 FROM sp_bad b WHERE b.id IS NOT DISTINCT FROM sp.id))
  UNION ALL SELECT 'service_tasks', (SELECT count(*) FROM service_tasks), (SELECT count(*) FROM t),
    (SELECT count(*) FROM t WHERE EXISTS (SELECT 1 FROM t_bad b WHERE b.id IS NOT DISTINCT FROM t.id))
  UNION ALL SELECT 'task_status_history', (SELECT count(*) FROM task_status_history), (SELECT count(*) FROM h),
    (SELECT count(*) FROM h WHERE EXISTS (SELECT 1 FROM h_bad b WHERE b.id IS NOT DISTINCT FROM h.id))
  UNION ALL SELECT 'recruitment_requests', (SELECT count(*) FROM recruitment_requests), (SELECT count(*) FROM r),
    (SELECT count(*) FROM r WHERE EXISTS (SELECT 1 FROM r_bad b WHERE b.id IS NOT DISTINCT FROM r.id)))
SELECT table_name, n_read, n_distinct, n_distinct - n_rejected AS n_accepted, n_rejected FROM counts
