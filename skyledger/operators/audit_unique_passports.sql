-- Passengers sharing a passport number with another passenger row.
SELECT DISTINCT 'passenger' AS table_name, 'unique_passport_number' AS rule, CAST(p.id AS VARCHAR) AS key
FROM passenger p WHERE p.passport_number IN (
  SELECT passport_number FROM passenger GROUP BY passport_number HAVING count(*) > 1)
