-- Meal and service order counts and revenue per band and item.
WITH trav AS (
  SELECT DISTINCT ON (rp.id) rp.id, rp.reservation_flight_id, rp.services, rp.meals, c.category_name
  FROM reservation_passenger rp JOIN passenger p ON rp.passenger_id = p.id JOIN age_category c ON c.id = p.age_category_id
),
menu AS (SELECT a.id AS airline_id, UNNEST(a.meals, recursive := true) FROM airline a),
menu1 AS (SELECT id, arg_min(name, airline_id) AS name, arg_min(price, airline_id) AS price FROM menu GROUP BY id),
svc AS (SELECT a.id AS airline_id, UNNEST(a.services, recursive := true) FROM airline a),
svc1 AS (SELECT airline_id, service_id, arg_min(price, id) AS price FROM svc GROUP BY 1, 2),
meal_orders AS (
  SELECT t.category_name, 'Meal' AS kind, m.name AS item_name, m.price
  FROM trav t, UNNEST(t.meals) AS u(o) JOIN menu1 m ON m.id = o.meal_id
),
service_orders AS (
  SELECT t.category_name, 'Other' AS kind, sv.name AS item_name, p.price
  FROM trav t, UNNEST(t.services) AS u(o)
  JOIN reservation_flight rf ON t.reservation_flight_id = rf.id
  JOIN flight f ON rf.flight_id = f.id JOIN aircraft ac ON f.aircraft_id = ac.id
  JOIN svc1 p ON p.airline_id = ac.airline_id AND p.service_id = o.service_id
  JOIN service sv ON sv.id = o.service_id
)
SELECT category_name, kind, item_name, count(*) AS order_count, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT * FROM meal_orders UNION ALL SELECT * FROM service_orders)
GROUP BY 1, 2, 3 ORDER BY category_name, revenue DESC
