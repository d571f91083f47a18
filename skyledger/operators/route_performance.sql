-- Flights, seats, travellers and revenue per route and month, one subquery per kind of price.
WITH f AS (
  SELECT f.id, f.departure_city_code AS a, f.arrival_city_code AS b, CAST(date_trunc('month', f.departure_date_time) AS DATE) AS m, ac.airline_id, coalesce(ac.total_seats, 0) AS seats
  FROM flight f LEFT JOIN aircraft ac ON ac.id = f.aircraft_id WHERE f.departure_city_code IS NOT NULL AND f.arrival_city_code IS NOT NULL
),
legs AS (
  SELECT rf.id AS leg_id, rf.baggage, f.a, f.b, f.m, al AS airline FROM reservation_flight rf JOIN f ON f.id = rf.flight_id
  JOIN reservation r ON r.id = rf.reservation_id AND r.status <> 'Cancelled' LEFT JOIN airline al ON al.id = f.airline_id
),
people AS (
  SELECT l.a, l.b, l.m, l.airline, t.*, p.age_category_id AS band FROM (SELECT DISTINCT ON (id) * FROM reservation_passenger) t
  JOIN legs l ON l.leg_id = t.reservation_flight_id LEFT JOIN passenger p ON p.id = t.passenger_id
),
menu AS (SELECT id, arg_min(price, airline_id) AS price FROM (SELECT a.id AS airline_id, UNNEST(a.meals, recursive := true) FROM airline a) GROUP BY 1),
money AS (
  SELECT a, b, m, list_sort([{'id': x.id, 'price': x.price} FOR x IN airline.age_prices IF x.category_id = band])[1].price AS price FROM people
  UNION ALL SELECT a, b, m, list_sort([{'id': x.id, 'price': x.price} FOR x IN airline.fares IF x.class_id = people.class_id])[1].price FROM people
  UNION ALL SELECT a, b, m, list_sort([{'id': x.id, 'price': x.price} FOR x IN airline.services IF x.service_id = s])[1].price
  FROM (SELECT a, b, m, airline, UNNEST(services).service_id AS s FROM people)
  UNION ALL SELECT a, b, m, menu.price FROM (SELECT a, b, m, UNNEST(meals).meal_id AS meal FROM people) o JOIN menu ON menu.id = o.meal
  UNION ALL SELECT a, b, m, list_max([o.price FOR o IN airline.baggage_options IF list_contains([g.additional_baggage_id FOR g IN baggage], o.id)]) FROM legs
),
months AS (
  SELECT a, b, m, count(*) AS n, sum(seats) AS seats FROM f GROUP BY ALL
),
total AS (
  SELECT months.*, coalesce(c.n, 0) AS travellers, coalesce(r.price, 0) AS revenue FROM months
  LEFT JOIN (SELECT a, b, m, count(DISTINCT id) AS n FROM people GROUP BY ALL) c USING (a, b, m)
  LEFT JOIN (SELECT a, b, m, sum(price) AS price FROM money GROUP BY ALL) r USING (a, b, m)
)
SELECT x.a AS departure_city_code, x.b AS arrival_city_code, x.m AS month, x.n AS flight_count, CAST(x.seats AS BIGINT) AS seats, x.travellers,
       CAST(x.revenue AS DECIMAL(38,2)) AS revenue, CAST(y.revenue AS DECIMAL(38,2)) AS revenue_year_before
FROM total x LEFT JOIN total y ON y.a = x.a AND y.b = x.b AND y.m + INTERVAL 1 YEAR = x.m
