-- Flights of 2026 per airline name, counted anew after the schedule changes.
WITH change AS (
  SELECT * FROM flight_change WHERE operation IN ('insert', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY change_id DESC) = 1
),
after AS (
  SELECT id, aircraft_id, departure_city_code, arrival_city_code, departure_date_time, arrival_date_time, available_seats
  FROM flight WHERE id NOT IN (SELECT flight_id FROM change)
  UNION ALL
  SELECT flight_id, aircraft_id, departure_city_code, arrival_city_code, departure_date_time, arrival_date_time, available_seats
  FROM change WHERE operation <> 'delete'
)
SELECT al.name AS airline_name, count(*) AS flight_count
FROM after f JOIN aircraft ac ON ac.id = f.aircraft_id JOIN airline al ON al.id = ac.airline_id
WHERE year(f.departure_date_time) = 2026 GROUP BY al.name
