SELECT store_id AS group_id, CAST(date_trunc('month', date_start) AS DATE) AS month, count(*) AS n_tasks,
       CAST(sum(date_end - date_start + 1) AS BIGINT) AS planned_days, count(DISTINCT store_id) AS n_stores
FROM service_tasks WHERE status IN ('completed', 'closed') GROUP BY ALL
