-- Per band, the operating airline's age prices summed over the band's travellers.
WITH trav AS (SELECT DISTINCT id, reservation_flight_id, passenger_id FROM reservation_passenger),
prices AS (SELECT a.id AS airline_id, UNNEST(a.age_prices, recursive := true) FROM airline a),
hits AS (
  SELECT p.age_category_id AS band_id, pr.price
  FROM trav t JOIN passenger p ON t.passenger_id = p.id
  JOIN reservation_flight rf ON t.reservation_flight_id = rf.id
  JOIN flight f ON rf.flight_id = f.id JOIN aircraft ac ON f.aircraft_id = ac.id
  JOIN prices pr ON pr.airline_id = ac.airline_id AND pr.category_id = p.age_category_id
)
SELECT c.category_name, CAST(coalesce(sum(h.price), 0) AS DECIMAL(38,2)) AS revenue
FROM age_category c LEFT JOIN hits h ON h.band_id = c.id GROUP BY c.category_name
