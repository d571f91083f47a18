-- Unaccompanied-minor orders on flights departing 2025-10-10, rolled up.
WITH orders AS (
  SELECT DISTINCT s.id AS order_id, al.name AS airline_name, f.departure_date_time
  FROM (SELECT DISTINCT * FROM reservation_passenger) rp, UNNEST(rp.services) AS u(s)
  JOIN service sv ON s.service_id = sv.id
  JOIN passenger p ON rp.passenger_id = p.id
  JOIN reservation_flight rf ON rp.reservation_flight_id = rf.id
  JOIN reservation r ON rf.reservation_id = r.id
  JOIN flight f ON rf.flight_id = f.id
  JOIN aircraft ac ON f.aircraft_id = ac.id
  JOIN airline al ON ac.airline_id = al.id
  WHERE sv.name = 'Unaccompanied Minor Service'
    AND f.departure_date_time >= TIMESTAMP '2025-10-10' AND f.departure_date_time < TIMESTAMP '2025-10-11'
)
SELECT airline_name, departure_date_time, count(*) AS order_count,
       CAST(grouping(airline_name, departure_date_time) AS INTEGER) AS grouping_level
FROM orders GROUP BY ROLLUP (airline_name, departure_date_time) HAVING count(*) > 0
ORDER BY airline_name NULLS FIRST, departure_date_time NULLS FIRST
