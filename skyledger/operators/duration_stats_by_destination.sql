-- Min, max and truncated mean minutes per arrival city code.
SELECT arrival_city_code, min(duration) AS min_duration, max(duration) AS max_duration,
       CAST(sum(duration)::BIGINT // count(duration) AS INTEGER) AS avg_duration
FROM flight GROUP BY arrival_city_code
