-- Computed price of every booking against the sum of its payments.
WITH trav AS (SELECT DISTINCT ON (id) * FROM reservation_passenger),
legs AS (
  SELECT rf.id AS leg_id, rf.reservation_id, rf.baggage, ac.airline_id
  FROM reservation_flight rf LEFT JOIN flight f ON rf.flight_id = f.id LEFT JOIN aircraft ac ON f.aircraft_id = ac.id
  WHERE rf.reservation_id IS NOT NULL
),
agep AS (SELECT airline_id, category_id, arg_min(price, id) AS price FROM (SELECT a.id AS airline_id, UNNEST(a.age_prices, recursive := true) FROM airline a) GROUP BY 1, 2),
fares AS (SELECT airline_id, class_id, arg_min(price, id) AS price FROM (SELECT a.id AS airline_id, UNNEST(a.fares, recursive := true) FROM airline a) GROUP BY 1, 2),
svc AS (SELECT airline_id, service_id, arg_min(price, id) AS price FROM (SELECT a.id AS airline_id, UNNEST(a.services, recursive := true) FROM airline a) GROUP BY 1, 2),
bags AS (SELECT a.id AS airline_id, b.id AS option_id, b.price FROM airline a, UNNEST(a.baggage_options) AS u(b)),
menu AS (SELECT id AS meal_id, arg_min(price, airline_id) AS price FROM (SELECT a.id AS airline_id, UNNEST(a.meals, recursive := true) FROM airline a) GROUP BY 1),
tl AS (SELECT t.*, l.reservation_id, l.airline_id, p.age_category_id FROM trav t JOIN legs l ON t.reservation_flight_id = l.leg_id LEFT JOIN passenger p ON t.passenger_id = p.id),
items AS (
  SELECT tl.reservation_id, ap.price AS age, 0 AS fare, 0 AS service, 0 AS meal, 0 AS bag, CASE WHEN ap.price IS NULL THEN 1 ELSE 0 END AS unpriced
  FROM tl LEFT JOIN agep ap ON ap.airline_id = tl.airline_id AND ap.category_id = tl.age_category_id
  UNION ALL
  SELECT tl.reservation_id, 0, fp.price, 0, 0, 0, CASE WHEN fp.price IS NULL THEN 1 ELSE 0 END
  FROM tl LEFT JOIN fares fp ON fp.airline_id = tl.airline_id AND fp.class_id = tl.class_id
  UNION ALL
  SELECT tl.reservation_id, 0, 0, sp.price, 0, 0, CASE WHEN sp.price IS NULL THEN 1 ELSE 0 END
  FROM tl, UNNEST(tl.services) AS u(o) LEFT JOIN svc sp ON sp.airline_id = tl.airline_id AND sp.service_id = o.service_id
  UNION ALL
  SELECT tl.reservation_id, 0, 0, 0, mp.price, 0, CASE WHEN mp.price IS NULL THEN 1 ELSE 0 END
  FROM tl, UNNEST(tl.meals) AS u(o) LEFT JOIN menu mp ON mp.meal_id = o.meal_id
  UNION ALL
  SELECT l.reservation_id, 0, 0, 0, 0, max(bp.price), sum(CASE WHEN bp.price IS NULL THEN 1 ELSE 0 END)
  FROM legs l, UNNEST(l.baggage) AS u(o) LEFT JOIN bags bp ON bp.airline_id = l.airline_id AND bp.option_id = o.additional_baggage_id
  GROUP BY l.leg_id, l.reservation_id
),
parts AS (
  SELECT reservation_id, coalesce(sum(age), 0) AS age, coalesce(sum(fare), 0) AS fare, coalesce(sum(service), 0) AS service,
         coalesce(sum(meal), 0) AS meal, coalesce(sum(bag), 0) AS bag, sum(unpriced) AS unpriced
  FROM items GROUP BY 1
)
, paid AS (SELECT r.id, coalesce(sum(p.amount), 0) AS paid FROM reservation r LEFT JOIN UNNEST(r.payments) AS u(p) ON true GROUP BY 1),
tot AS (SELECT r.id, r.status,
               coalesce(age, 0) + coalesce(fare, 0) + coalesce(service, 0) + coalesce(meal, 0) + coalesce(bag, 0) AS total,
               coalesce(unpriced, 0) AS unpriced
        FROM reservation r LEFT JOIN parts ON parts.reservation_id = r.id)
SELECT tot.id AS reservation_id, tot.status, CAST(total AS DECIMAL(18,2)) AS total_price,
       CAST(paid.paid AS DECIMAL(18,2)) AS paid_amount, CAST(total - paid.paid AS DECIMAL(18,2)) AS balance_due,
       CAST(unpriced AS BIGINT) AS unpriced_items
FROM tot JOIN paid ON paid.id = tot.id
