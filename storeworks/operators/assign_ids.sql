-- Consecutive new task ids for create commands, in (at, cmd_id) order.
SELECT cmd_id,
  (SELECT greatest(coalesce(max(id), 0), 0) FROM service_tasks)
  + row_number() OVER (ORDER BY "at" NULLS LAST, cmd_id) AS id
FROM task_commands WHERE kind = 'create'
