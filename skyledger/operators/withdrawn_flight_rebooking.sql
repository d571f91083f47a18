-- The next flight with room for each leg on a withdrawn flight.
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
),
leg AS (
  SELECT l.id AS leg_id, l.reservation_id, f.id AS old_flight_id, f.departure_city_code AS origin, f.arrival_city_code AS dest,
         f.departure_date_time AS old_departure, f.arrival_date_time AS old_arrival,
         (SELECT count(DISTINCT p.id) FROM reservation_passenger p WHERE p.reservation_flight_id = l.id) AS need
  FROM reservation_flight l JOIN flight f ON f.id = l.flight_id JOIN change c ON c.flight_id = f.id AND c.operation = 'delete'
  JOIN reservation r ON r.id = l.reservation_id WHERE r.status IS DISTINCT FROM 'Cancelled'
)
SELECT leg_id, reservation_id, old_flight_id, a.id AS new_flight_id, a.departure_date_time AS new_departure
FROM leg LEFT JOIN after a ON a.departure_city_code = origin AND a.arrival_city_code = dest AND a.departure_date_time >= old_departure
  AND abs(year(a.departure_date_time) - year(old_departure)) <= 1 AND abs(year(a.arrival_date_time) - year(old_arrival)) <= 1
  AND a.available_seats >= need
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY a.departure_date_time, a.id) = 1
