-- Active tasks at inactive stores or by inactive users.
SELECT * FROM (
  SELECT t.id AS task_id, t.store_id, t.created_by,
    coalesce(s.is_active = FALSE, FALSE) AS store_inactive,
    coalesce(u.is_active = FALSE, FALSE) AS creator_inactive
  FROM service_tasks t LEFT JOIN stores s ON s.id = t.store_id LEFT JOIN users u ON u.id = t.created_by
  WHERE t.status IN ('new', 'in_progress')
) WHERE store_inactive OR creator_inactive
