-- Flights whose times and duration disagree or whose duration is out of range.
SELECT 'flight' AS table_name, rule, CAST(id AS VARCHAR) AS key FROM (
  SELECT id, 'departure_before_arrival' AS rule FROM flight WHERE NOT (departure_date_time < arrival_date_time)
  UNION ALL SELECT id, 'duration_matches' FROM flight
    WHERE date_diff('minute', date_trunc('minute', departure_date_time), date_trunc('minute', arrival_date_time)) <> duration
  UNION ALL SELECT id, 'duration_range' FROM flight WHERE duration < 1 OR duration > 1440
)
