-- Active, available specialists of trades 1 or 2 in two named regions.
SELECT id, specialization_id, region, contract_status, is_available
FROM specialists
WHERE specialization_id IN (1, 2)
  AND lower(regexp_replace(region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN (lower('Заречный округ'), lower('Озёрный край'))
  AND contract_status IN ('active')
  AND is_available = TRUE
