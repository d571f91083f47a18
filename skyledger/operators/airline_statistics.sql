-- Per airline with meals and fares: flight, meal and fare statistics.
WITH meals AS (SELECT a.id AS airline_id, UNNEST(a.meals, recursive := true) FROM airline a),
fares AS (SELECT a.id AS airline_id, UNNEST(a.fares, recursive := true) FROM airline a),
ms AS (SELECT airline_id, CAST(round(avg(price), 4) AS DECIMAL(14,4)) AS avg_meal_price, max(price) AS max_meal_price FROM meals GROUP BY 1),
fs AS (SELECT airline_id, CAST(round(avg(price), 4) AS DECIMAL(14,4)) AS avg_fare, max(price) AS max_fare FROM fares GROUP BY 1),
fl AS (
  SELECT ac.airline_id, count(*) AS flight_count, avg(f.duration) / 60.0 AS avg_duration_hours,
         avg(CASE WHEN ac.total_seats > 0 THEN f.available_seats::DOUBLE / ac.total_seats END) AS avg_free_seat_ratio
  FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id GROUP BY 1
)
SELECT ms.airline_id, CAST(coalesce(fl.flight_count, 0) AS BIGINT) AS flight_count, fl.avg_duration_hours,
       fl.avg_free_seat_ratio, ms.avg_meal_price, ms.max_meal_price, fs.avg_fare, fs.max_fare
FROM ms JOIN fs ON ms.airline_id = fs.airline_id LEFT JOIN fl ON fl.airline_id = ms.airline_id
