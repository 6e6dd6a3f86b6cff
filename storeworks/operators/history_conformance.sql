-- Log rows breaking the process rules.
WITH h AS (SELECT DISTINCT * FROM task_status_history),
legal(l_old, l_new, l_role) AS (VALUES (NULL, 'new', 'store_manager'), ('new', 'in_progress', 'store_manager'),
  ('in_progress', 'completed', 'office_manager'), ('completed', 'closed', 'office_manager'),
  ('new', 'cancelled', 'store_manager'), ('in_progress', 'cancelled', 'store_manager')),
d AS (SELECT *, lag(new_status) OVER w AS prev_status, row_number() OVER w AS rn
      FROM h WHERE changed_at IS NOT NULL WINDOW w AS (PARTITION BY task_id ORDER BY changed_at, id))
SELECT DISTINCT * FROM (
  SELECT id AS history_id, task_id, 'missing_time' AS rule FROM h WHERE changed_at IS NULL
  UNION ALL
  SELECT h.id, h.task_id, 'illegal_transition' FROM h
  WHERE NOT EXISTS (SELECT 1 FROM legal l WHERE l.l_old IS NOT DISTINCT FROM h.old_status AND l.l_new = h.new_status)
  UNION ALL
  SELECT h.id, h.task_id, 'wrong_role' FROM h JOIN legal l ON l.l_old IS NOT DISTINCT FROM h.old_status AND l.l_new = h.new_status
  LEFT JOIN users u ON u.id = h.changed_by
  WHERE u.role IS NULL OR u.role <> l.l_role
  UNION ALL
  SELECT id, task_id, 'broken_chain' FROM d
  WHERE (rn = 1 AND old_status IS NOT NULL) OR (rn > 1 AND old_status IS DISTINCT FROM prev_status)
)
