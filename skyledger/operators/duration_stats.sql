-- Min, max and truncated mean minutes of flights into HVX (always one row).
SELECT min(duration) AS min_duration, max(duration) AS max_duration,
       CAST(CASE WHEN count(duration) > 0 THEN sum(duration)::BIGINT // count(duration) END AS INTEGER) AS avg_duration
FROM flight WHERE arrival_city_code = 'HVX'
