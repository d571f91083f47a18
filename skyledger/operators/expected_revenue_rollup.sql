-- Sold-out revenue rolled up over airline, aircraft code, cabin name and cabin id.
WITH fares AS (SELECT a.id AS airline_id, UNNEST(a.fares, recursive := true) FROM airline a),
base AS (
  SELECT ac.airline_id, ac.code AS aircraft_code, c.name AS cabin_name, c.id AS cabin_id,
         fa.price * CASE WHEN c.name = 'First Class' THEN ac.first_class_seats
                         WHEN c.name = 'Business' THEN ac.business_class_seats
                         WHEN c.name = 'Economy' THEN ac.economy_class_seats ELSE 0 END AS v
  FROM aircraft ac JOIN fares fa ON fa.airline_id = ac.airline_id JOIN cabin_class c ON c.id = fa.class_id
)
SELECT airline_id, aircraft_code, cabin_name, cabin_id, CAST(sum(v) AS DECIMAL(38,2)) AS expected_revenue,
       CAST(grouping(airline_id, aircraft_code, cabin_name, cabin_id) AS INTEGER) AS grouping_level
FROM base GROUP BY ROLLUP (airline_id, aircraft_code, cabin_name, cabin_id) HAVING count(*) > 0
