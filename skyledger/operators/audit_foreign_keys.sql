-- Non-NULL references to rows that do not exist.
WITH fares AS (SELECT UNNEST(a.fares, recursive := true) FROM airline a),
svc AS (SELECT UNNEST(a.services, recursive := true) FROM airline a),
agep AS (SELECT UNNEST(a.age_prices, recursive := true) FROM airline a),
bag_opts AS (SELECT UNNEST(a.baggage_options, recursive := true) FROM airline a),
meals AS (SELECT UNNEST(a.meals, recursive := true) FROM airline a),
refunds AS (SELECT y.id, y.passenger_id FROM reservation, UNNEST(cancellations) AS u(x), UNNEST(x.refunds) AS v(y)),
rab AS (SELECT x.id, x.additional_baggage_id FROM reservation_flight, UNNEST(baggage) AS u(x)),
rsv AS (SELECT x.id, x.service_id FROM reservation_passenger, UNNEST(services) AS u(x)),
rml AS (SELECT x.id, x.meal_id FROM reservation_passenger, UNNEST(meals) AS u(x)),
v AS (
  SELECT 'aircraft' AS table_name, 'fk:airline_id' AS rule, id FROM aircraft WHERE airline_id IS NOT NULL AND airline_id NOT IN (SELECT id FROM airline)
  UNION ALL SELECT 'flight', 'fk:aircraft_id', id FROM flight WHERE aircraft_id IS NOT NULL AND aircraft_id NOT IN (SELECT id FROM aircraft)
  UNION ALL SELECT 'flight', 'fk:departure_city_code', id FROM flight WHERE departure_city_code IS NOT NULL AND departure_city_code NOT IN (SELECT code FROM city_code)
  UNION ALL SELECT 'flight', 'fk:arrival_city_code', id FROM flight WHERE arrival_city_code IS NOT NULL AND arrival_city_code NOT IN (SELECT code FROM city_code)
  UNION ALL SELECT 'passenger', 'fk:age_category_id', id FROM passenger WHERE age_category_id IS NOT NULL AND age_category_id NOT IN (SELECT id FROM age_category)
  UNION ALL SELECT 'airline_age_category', 'fk:category_id', id FROM agep WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM age_category)
  UNION ALL SELECT 'airline_class', 'fk:class_id', id FROM fares WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM cabin_class)
  UNION ALL SELECT 'reservation_passenger', 'fk:class_id', id FROM reservation_passenger WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM cabin_class)
  UNION ALL SELECT 'airline_service', 'fk:service_id', id FROM svc WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT id FROM service)
  UNION ALL SELECT 'reservation_service', 'fk:service_id', id FROM rsv WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT id FROM service)
  UNION ALL SELECT 'reservation', 'fk:reservation_made_by', id FROM reservation WHERE reservation_made_by IS NOT NULL AND reservation_made_by NOT IN (SELECT id FROM passenger)
  UNION ALL SELECT 'cancellation_refund', 'fk:passenger_id', id FROM refunds WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT id FROM passenger)
  UNION ALL SELECT 'reservation_flight', 'fk:reservation_id', id FROM reservation_flight WHERE reservation_id IS NOT NULL AND reservation_id NOT IN (SELECT id FROM reservation)
  UNION ALL SELECT 'reservation_flight', 'fk:flight_id', id FROM reservation_flight WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT id FROM flight)
  UNION ALL SELECT 'reservation_additional_baggage', 'fk:additional_baggage_id', id FROM rab WHERE additional_baggage_id IS NOT NULL AND additional_baggage_id NOT IN (SELECT id FROM bag_opts)
  UNION ALL SELECT 'reservation_passenger', 'fk:reservation_flight_id', id FROM reservation_passenger WHERE reservation_flight_id IS NOT NULL AND reservation_flight_id NOT IN (SELECT id FROM reservation_flight)
  UNION ALL SELECT 'reservation_passenger', 'fk:passenger_id', id FROM reservation_passenger WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT id FROM passenger)
  UNION ALL SELECT 'reservation_meal', 'fk:meal_id', id FROM rml WHERE meal_id IS NOT NULL AND meal_id NOT IN (SELECT id FROM meals)
)
SELECT DISTINCT table_name, rule, CAST(id AS VARCHAR) AS key FROM v
