-- All nine integrity audits as one violation table, one row per table, rule and key.
SELECT DISTINCT * FROM (
SELECT * FROM (
WITH keys AS (
  SELECT 'age_category' AS t, CAST(id AS VARCHAR) AS k FROM age_category
  UNION ALL SELECT 'cabin_class', CAST(id AS VARCHAR) FROM cabin_class
  UNION ALL SELECT 'service', CAST(id AS VARCHAR) FROM service
  UNION ALL SELECT 'airline', CAST(id AS VARCHAR) FROM airline
  UNION ALL SELECT 'aircraft', CAST(id AS VARCHAR) FROM aircraft
  UNION ALL SELECT 'city_code', code FROM city_code
  UNION ALL SELECT 'flight', CAST(id AS VARCHAR) FROM flight
  UNION ALL SELECT 'passenger', CAST(id AS VARCHAR) FROM passenger
  UNION ALL SELECT 'reservation', CAST(id AS VARCHAR) FROM reservation
  UNION ALL SELECT 'reservation_flight', CAST(id AS VARCHAR) FROM reservation_flight
  UNION ALL SELECT 'reservation_passenger', CAST(id AS VARCHAR) FROM reservation_passenger
  UNION ALL SELECT 'airline_class', CAST(x.id AS VARCHAR) FROM airline, UNNEST(fares) AS u(x)
  UNION ALL SELECT 'airline_meal', CAST(x.id AS VARCHAR) FROM airline, UNNEST(meals) AS u(x)
  UNION ALL SELECT 'airline_service', CAST(x.id AS VARCHAR) FROM airline, UNNEST(services) AS u(x)
  UNION ALL SELECT 'airline_age_category', CAST(x.id AS VARCHAR) FROM airline, UNNEST(age_prices) AS u(x)
  UNION ALL SELECT 'additional_checked_baggage', CAST(x.id AS VARCHAR) FROM airline, UNNEST(baggage_options) AS u(x)
  UNION ALL SELECT 'credit_account', CAST(x.id AS VARCHAR) FROM passenger, UNNEST(credit_accounts) AS u(x)
  UNION ALL SELECT 'payment', CAST(x.id AS VARCHAR) FROM reservation, UNNEST(payments) AS u(x)
  UNION ALL SELECT 'cancellation', CAST(x.id AS VARCHAR) FROM reservation, UNNEST(cancellations) AS u(x)
  UNION ALL SELECT 'cancellation_refund', CAST(y.id AS VARCHAR) FROM reservation, UNNEST(cancellations) AS u(x), UNNEST(x.refunds) AS v(y)
  UNION ALL SELECT 'reservation_additional_baggage', CAST(x.id AS VARCHAR) FROM reservation_flight, UNNEST(baggage) AS u(x)
  UNION ALL SELECT 'reservation_service', CAST(x.id AS VARCHAR) FROM reservation_passenger, UNNEST(services) AS u(x)
  UNION ALL SELECT 'reservation_meal', CAST(x.id AS VARCHAR) FROM reservation_passenger, UNNEST(meals) AS u(x)
  UNION ALL SELECT 'ticket', CAST(x.id AS VARCHAR) FROM reservation_passenger, UNNEST(tickets) AS u(x)
)
SELECT t AS table_name, 'duplicate_key' AS rule, k AS key FROM keys WHERE k IS NOT NULL GROUP BY t, k HAVING count(*) > 1
UNION ALL SELECT DISTINCT t, 'null_key', CAST(NULL AS VARCHAR) FROM keys WHERE k IS NULL
)
UNION ALL
SELECT * FROM (
SELECT DISTINCT 'passenger' AS table_name, 'unique_passport_number' AS rule, CAST(p.id AS VARCHAR) AS key
FROM passenger p WHERE p.passport_number IN (
  SELECT passport_number FROM passenger GROUP BY passport_number HAVING count(*) > 1)
)
UNION ALL
SELECT * FROM (
SELECT DISTINCT * FROM (
  SELECT 'age_category' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM age_category WHERE id IS NULL
  UNION ALL SELECT 'age_category' AS table_name, 'not_null:category_name' AS rule, CAST(id AS VARCHAR) AS key FROM age_category WHERE category_name IS NULL
  UNION ALL SELECT 'age_category' AS table_name, 'not_null:min_age' AS rule, CAST(id AS VARCHAR) AS key FROM age_category WHERE min_age IS NULL
  UNION ALL SELECT 'cabin_class' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM cabin_class WHERE id IS NULL
  UNION ALL SELECT 'cabin_class' AS table_name, 'not_null:name' AS rule, CAST(id AS VARCHAR) AS key FROM cabin_class WHERE name IS NULL
  UNION ALL SELECT 'service' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM service WHERE id IS NULL
  UNION ALL SELECT 'service' AS table_name, 'not_null:name' AS rule, CAST(id AS VARCHAR) AS key FROM service WHERE name IS NULL
  UNION ALL SELECT 'airline' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE id IS NULL
  UNION ALL SELECT 'airline' AS table_name, 'not_null:name' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE name IS NULL
  UNION ALL SELECT 'airline' AS table_name, 'not_null:country' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE country IS NULL
  UNION ALL SELECT 'airline' AS table_name, 'not_null:restrict_under12_travel_alone' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE restrict_under12_travel_alone IS NULL
  UNION ALL SELECT 'airline' AS table_name, 'not_null:fares' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE fares IS NULL
  UNION ALL SELECT 'airline' AS table_name, 'not_null:meals' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE meals IS NULL
  UNION ALL SELECT 'airline' AS table_name, 'not_null:services' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE services IS NULL
  UNION ALL SELECT 'airline' AS table_name, 'not_null:age_prices' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE age_prices IS NULL
  UNION ALL SELECT 'airline' AS table_name, 'not_null:baggage_options' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE baggage_options IS NULL
  UNION ALL SELECT 'aircraft' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM aircraft WHERE id IS NULL
  UNION ALL SELECT 'aircraft' AS table_name, 'not_null:code' AS rule, CAST(id AS VARCHAR) AS key FROM aircraft WHERE code IS NULL
  UNION ALL SELECT 'aircraft' AS table_name, 'not_null:total_seats' AS rule, CAST(id AS VARCHAR) AS key FROM aircraft WHERE total_seats IS NULL
  UNION ALL SELECT 'aircraft' AS table_name, 'not_null:first_class_seats' AS rule, CAST(id AS VARCHAR) AS key FROM aircraft WHERE first_class_seats IS NULL
  UNION ALL SELECT 'aircraft' AS table_name, 'not_null:business_class_seats' AS rule, CAST(id AS VARCHAR) AS key FROM aircraft WHERE business_class_seats IS NULL
  UNION ALL SELECT 'aircraft' AS table_name, 'not_null:economy_class_seats' AS rule, CAST(id AS VARCHAR) AS key FROM aircraft WHERE economy_class_seats IS NULL
  UNION ALL SELECT 'city_code' AS table_name, 'not_null:code' AS rule, CAST(code AS VARCHAR) AS key FROM city_code WHERE code IS NULL
  UNION ALL SELECT 'city_code' AS table_name, 'not_null:city_name' AS rule, CAST(code AS VARCHAR) AS key FROM city_code WHERE city_name IS NULL
  UNION ALL SELECT 'city_code' AS table_name, 'not_null:country' AS rule, CAST(code AS VARCHAR) AS key FROM city_code WHERE country IS NULL
  UNION ALL SELECT 'flight' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE id IS NULL
  UNION ALL SELECT 'flight' AS table_name, 'not_null:flight_number' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE flight_number IS NULL
  UNION ALL SELECT 'flight' AS table_name, 'not_null:departure_date_time' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE departure_date_time IS NULL
  UNION ALL SELECT 'flight' AS table_name, 'not_null:arrival_date_time' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE arrival_date_time IS NULL
  UNION ALL SELECT 'flight' AS table_name, 'not_null:duration' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE duration IS NULL
  UNION ALL SELECT 'flight' AS table_name, 'not_null:available_seats' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE available_seats IS NULL
  UNION ALL SELECT 'passenger' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE id IS NULL
  UNION ALL SELECT 'passenger' AS table_name, 'not_null:first_name' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE first_name IS NULL
  UNION ALL SELECT 'passenger' AS table_name, 'not_null:last_name' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE last_name IS NULL
  UNION ALL SELECT 'passenger' AS table_name, 'not_null:date_of_birth' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE date_of_birth IS NULL
  UNION ALL SELECT 'passenger' AS table_name, 'not_null:passport_number' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE passport_number IS NULL
  UNION ALL SELECT 'passenger' AS table_name, 'not_null:email' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE email IS NULL
  UNION ALL SELECT 'passenger' AS table_name, 'not_null:credit_accounts' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE credit_accounts IS NULL
  UNION ALL SELECT 'reservation' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM reservation WHERE id IS NULL
  UNION ALL SELECT 'reservation' AS table_name, 'not_null:reservation_date' AS rule, CAST(id AS VARCHAR) AS key FROM reservation WHERE reservation_date IS NULL
  UNION ALL SELECT 'reservation' AS table_name, 'not_null:status' AS rule, CAST(id AS VARCHAR) AS key FROM reservation WHERE status IS NULL
  UNION ALL SELECT 'reservation' AS table_name, 'not_null:trip_type' AS rule, CAST(id AS VARCHAR) AS key FROM reservation WHERE trip_type IS NULL
  UNION ALL SELECT 'reservation' AS table_name, 'not_null:number_of_passengers' AS rule, CAST(id AS VARCHAR) AS key FROM reservation WHERE number_of_passengers IS NULL
  UNION ALL SELECT 'reservation' AS table_name, 'not_null:payments' AS rule, CAST(id AS VARCHAR) AS key FROM reservation WHERE payments IS NULL
  UNION ALL SELECT 'reservation' AS table_name, 'not_null:cancellations' AS rule, CAST(id AS VARCHAR) AS key FROM reservation WHERE cancellations IS NULL
  UNION ALL SELECT 'reservation_flight' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM reservation_flight WHERE id IS NULL
  UNION ALL SELECT 'reservation_flight' AS table_name, 'not_null:baggage' AS rule, CAST(id AS VARCHAR) AS key FROM reservation_flight WHERE baggage IS NULL
  UNION ALL SELECT 'reservation_passenger' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM reservation_passenger WHERE id IS NULL
  UNION ALL SELECT 'reservation_passenger' AS table_name, 'not_null:travel_type' AS rule, CAST(id AS VARCHAR) AS key FROM reservation_passenger WHERE travel_type IS NULL
  UNION ALL SELECT 'reservation_passenger' AS table_name, 'not_null:services' AS rule, CAST(id AS VARCHAR) AS key FROM reservation_passenger WHERE services IS NULL
  UNION ALL SELECT 'reservation_passenger' AS table_name, 'not_null:meals' AS rule, CAST(id AS VARCHAR) AS key FROM reservation_passenger WHERE meals IS NULL
  UNION ALL SELECT 'reservation_passenger' AS table_name, 'not_null:tickets' AS rule, CAST(id AS VARCHAR) AS key FROM reservation_passenger WHERE tickets IS NULL
  UNION ALL SELECT 'airline_class', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.fares) AS e FROM airline p) WHERE e.id IS NULL
  UNION ALL SELECT 'airline_class', 'not_null:price', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.fares) AS e FROM airline p) WHERE e.price IS NULL
  UNION ALL SELECT 'airline_class', 'not_null:carry_on_weight_limit', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.fares) AS e FROM airline p) WHERE e.carry_on_weight_limit IS NULL
  UNION ALL SELECT 'airline_class', 'not_null:checked_weight_limit', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.fares) AS e FROM airline p) WHERE e.checked_weight_limit IS NULL
  UNION ALL SELECT 'airline_meal', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.meals) AS e FROM airline p) WHERE e.id IS NULL
  UNION ALL SELECT 'airline_meal', 'not_null:name', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.meals) AS e FROM airline p) WHERE e.name IS NULL
  UNION ALL SELECT 'airline_meal', 'not_null:meal_type', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.meals) AS e FROM airline p) WHERE e.meal_type IS NULL
  UNION ALL SELECT 'airline_meal', 'not_null:price', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.meals) AS e FROM airline p) WHERE e.price IS NULL
  UNION ALL SELECT 'airline_meal', 'not_null:vegetarian', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.meals) AS e FROM airline p) WHERE e.vegetarian IS NULL
  UNION ALL SELECT 'airline_service', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.services) AS e FROM airline p) WHERE e.id IS NULL
  UNION ALL SELECT 'airline_service', 'not_null:price', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.services) AS e FROM airline p) WHERE e.price IS NULL
  UNION ALL SELECT 'airline_age_category', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.age_prices) AS e FROM airline p) WHERE e.id IS NULL
  UNION ALL SELECT 'airline_age_category', 'not_null:price', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.age_prices) AS e FROM airline p) WHERE e.price IS NULL
  UNION ALL SELECT 'additional_checked_baggage', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.baggage_options) AS e FROM airline p) WHERE e.id IS NULL
  UNION ALL SELECT 'additional_checked_baggage', 'not_null:baggage_limit', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.baggage_options) AS e FROM airline p) WHERE e.baggage_limit IS NULL
  UNION ALL SELECT 'additional_checked_baggage', 'not_null:price', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS airline_id, UNNEST(p.baggage_options) AS e FROM airline p) WHERE e.price IS NULL
  UNION ALL SELECT 'credit_account', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS passenger_id, UNNEST(p.credit_accounts) AS e FROM passenger p) WHERE e.id IS NULL
  UNION ALL SELECT 'credit_account', 'not_null:balance', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS passenger_id, UNNEST(p.credit_accounts) AS e FROM passenger p) WHERE e.balance IS NULL
  UNION ALL SELECT 'credit_account', 'not_null:passenger_id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS passenger_id, UNNEST(p.credit_accounts) AS e FROM passenger p) WHERE passenger_id IS NULL
  UNION ALL SELECT 'payment', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_id, UNNEST(p.payments) AS e FROM reservation p) WHERE e.id IS NULL
  UNION ALL SELECT 'payment', 'not_null:amount', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_id, UNNEST(p.payments) AS e FROM reservation p) WHERE e.amount IS NULL
  UNION ALL SELECT 'payment', 'not_null:payment_date', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_id, UNNEST(p.payments) AS e FROM reservation p) WHERE e.payment_date IS NULL
  UNION ALL SELECT 'cancellation', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_id, UNNEST(p.cancellations) AS e FROM reservation p) WHERE e.id IS NULL
  UNION ALL SELECT 'cancellation', 'not_null:cancellation_date', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_id, UNNEST(p.cancellations) AS e FROM reservation p) WHERE e.cancellation_date IS NULL
  UNION ALL SELECT 'cancellation', 'not_null:refunds', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_id, UNNEST(p.cancellations) AS e FROM reservation p) WHERE e.refunds IS NULL
  UNION ALL SELECT 'reservation_additional_baggage', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_flight_id, UNNEST(p.baggage) AS e FROM reservation_flight p) WHERE e.id IS NULL
  UNION ALL SELECT 'reservation_service', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_passenger_id, UNNEST(p.services) AS e FROM reservation_passenger p) WHERE e.id IS NULL
  UNION ALL SELECT 'reservation_meal', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_passenger_id, UNNEST(p.meals) AS e FROM reservation_passenger p) WHERE e.id IS NULL
  UNION ALL SELECT 'ticket', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_passenger_id, UNNEST(p.tickets) AS e FROM reservation_passenger p) WHERE e.id IS NULL
  UNION ALL SELECT 'ticket', 'not_null:check_in_status', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_passenger_id, UNNEST(p.tickets) AS e FROM reservation_passenger p) WHERE e.check_in_status IS NULL
  UNION ALL SELECT 'ticket', 'not_null:seat_number', CAST(e.id AS VARCHAR) FROM (SELECT p.id AS reservation_passenger_id, UNNEST(p.tickets) AS e FROM reservation_passenger p) WHERE e.seat_number IS NULL
  UNION ALL SELECT 'cancellation_refund', 'not_null:id', CAST(e.id AS VARCHAR) FROM (SELECT c.id AS cancellation_id, UNNEST(c.refunds) AS e FROM (SELECT UNNEST(r.cancellations) AS c FROM reservation r)) WHERE e.id IS NULL
  UNION ALL SELECT 'cancellation_refund', 'not_null:amount', CAST(e.id AS VARCHAR) FROM (SELECT c.id AS cancellation_id, UNNEST(c.refunds) AS e FROM (SELECT UNNEST(r.cancellations) AS c FROM reservation r)) WHERE e.amount IS NULL
  UNION ALL SELECT 'cancellation_refund', 'not_null:expiration_date', CAST(e.id AS VARCHAR) FROM (SELECT c.id AS cancellation_id, UNNEST(c.refunds) AS e FROM (SELECT UNNEST(r.cancellations) AS c FROM reservation r)) WHERE e.expiration_date IS NULL
)
)
UNION ALL
SELECT * FROM (
SELECT * FROM (
  SELECT 'age_category' AS table_name, 'max_size:category_name' AS rule, CAST(id AS VARCHAR) AS key FROM age_category WHERE length(category_name) > 10
  UNION ALL SELECT 'passenger' AS table_name, 'max_size:first_name' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE length(first_name) > 50
  UNION ALL SELECT 'passenger' AS table_name, 'max_size:last_name' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE length(last_name) > 50
  UNION ALL SELECT 'passenger' AS table_name, 'max_size:passport_number' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE length(passport_number) > 20
  UNION ALL SELECT 'passenger' AS table_name, 'max_size:email' AS rule, CAST(id AS VARCHAR) AS key FROM passenger WHERE length(email) > 100
  UNION ALL SELECT 'airline' AS table_name, 'max_size:name' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE length(name) > 100
  UNION ALL SELECT 'airline' AS table_name, 'max_size:country' AS rule, CAST(id AS VARCHAR) AS key FROM airline WHERE length(country) > 50
  UNION ALL SELECT 'aircraft' AS table_name, 'max_size:code' AS rule, CAST(id AS VARCHAR) AS key FROM aircraft WHERE length(code) > 50
  UNION ALL SELECT 'city_code' AS table_name, 'max_size:code' AS rule, CAST(code AS VARCHAR) AS key FROM city_code WHERE length(code) > 10
  UNION ALL SELECT 'city_code' AS table_name, 'max_size:city_name' AS rule, CAST(code AS VARCHAR) AS key FROM city_code WHERE length(city_name) > 50
  UNION ALL SELECT 'city_code' AS table_name, 'max_size:country' AS rule, CAST(code AS VARCHAR) AS key FROM city_code WHERE length(country) > 50
  UNION ALL SELECT 'flight' AS table_name, 'max_size:flight_number' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE length(flight_number) > 20
  UNION ALL SELECT 'flight' AS table_name, 'max_size:departure_city_code' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE length(departure_city_code) > 10
  UNION ALL SELECT 'flight' AS table_name, 'max_size:arrival_city_code' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE length(arrival_city_code) > 10
  UNION ALL SELECT 'cabin_class' AS table_name, 'max_size:name' AS rule, CAST(id AS VARCHAR) AS key FROM cabin_class WHERE length(name) > 20
  UNION ALL SELECT 'service' AS table_name, 'max_size:name' AS rule, CAST(id AS VARCHAR) AS key FROM service WHERE length(name) > 50
  UNION ALL SELECT 'reservation' AS table_name, 'max_size:status' AS rule, CAST(id AS VARCHAR) AS key FROM reservation WHERE length(status) > 10
  UNION ALL SELECT 'reservation' AS table_name, 'max_size:trip_type' AS rule, CAST(id AS VARCHAR) AS key FROM reservation WHERE length(trip_type) > 10
  UNION ALL SELECT 'reservation_passenger' AS table_name, 'max_size:travel_type' AS rule, CAST(id AS VARCHAR) AS key FROM reservation_passenger WHERE length(travel_type) > 10
  UNION ALL SELECT 'airline_meal', 'max_size:name', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.meals) AS e FROM airline p) WHERE length(e.name) > 50
  UNION ALL SELECT 'airline_meal', 'max_size:meal_type', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.meals) AS e FROM airline p) WHERE length(e.meal_type) > 15
  UNION ALL SELECT 'ticket', 'max_size:seat_number', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.tickets) AS e FROM reservation_passenger p) WHERE length(e.seat_number) > 15
  UNION ALL SELECT 'airline_class', 'max_size:price', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.fares) AS e FROM airline p) WHERE abs(e.price) >= 100000000
  UNION ALL SELECT 'airline_class', 'max_size:carry_on_weight_limit', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.fares) AS e FROM airline p) WHERE abs(e.carry_on_weight_limit) >= 1000
  UNION ALL SELECT 'airline_class', 'max_size:checked_weight_limit', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.fares) AS e FROM airline p) WHERE abs(e.checked_weight_limit) >= 1000
  UNION ALL SELECT 'airline_meal', 'max_size:price', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.meals) AS e FROM airline p) WHERE abs(e.price) >= 100000000
  UNION ALL SELECT 'airline_service', 'max_size:price', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.services) AS e FROM airline p) WHERE abs(e.price) >= 100000000
  UNION ALL SELECT 'airline_age_category', 'max_size:price', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.age_prices) AS e FROM airline p) WHERE abs(e.price) >= 100000
  UNION ALL SELECT 'additional_checked_baggage', 'max_size:baggage_limit', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.baggage_options) AS e FROM airline p) WHERE abs(e.baggage_limit) >= 1000
  UNION ALL SELECT 'additional_checked_baggage', 'max_size:price', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.baggage_options) AS e FROM airline p) WHERE abs(e.price) >= 100000
  UNION ALL SELECT 'credit_account', 'max_size:balance', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.credit_accounts) AS e FROM passenger p) WHERE abs(e.balance) >= 100000000
  UNION ALL SELECT 'payment', 'max_size:amount', CAST(e.id AS VARCHAR) FROM (SELECT UNNEST(p.payments) AS e FROM reservation p) WHERE abs(e.amount) >= 100000000
  UNION ALL SELECT 'cancellation_refund', 'max_size:amount', CAST(e.id AS VARCHAR) FROM (SELECT c.id AS cancellation_id, UNNEST(c.refunds) AS e FROM (SELECT UNNEST(r.cancellations) AS c FROM reservation r)) WHERE abs(e.amount) >= 100000000
)
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
SELECT 'flight' AS table_name, rule, CAST(id AS VARCHAR) AS key FROM (
  SELECT id, 'departure_before_arrival' AS rule FROM flight WHERE NOT (departure_date_time < arrival_date_time)
  UNION ALL SELECT id, 'duration_matches' FROM flight
    WHERE date_diff('minute', date_trunc('minute', departure_date_time), date_trunc('minute', arrival_date_time)) <> duration
  UNION ALL SELECT id, 'duration_range' FROM flight WHERE duration < 1 OR duration > 1440
)
)
UNION ALL
SELECT * FROM (
WITH meals AS (SELECT UNNEST(a.meals, recursive := true) FROM airline a)
SELECT 'airline_meal' AS table_name, 'meal_type' AS rule, CAST(id AS VARCHAR) AS key FROM meals
WHERE meal_type NOT IN ('Refreshment', 'Single meal', 'Multi meal', 'Special meal')
)
UNION ALL
SELECT * FROM (
SELECT DISTINCT 'reservation_passenger' AS table_name, 'travel_type' AS rule, CAST(id AS VARCHAR) AS key
FROM reservation_passenger WHERE travel_type NOT IN ('InLap', 'InSeat')
)
UNION ALL
SELECT * FROM (
SELECT 'flight' AS table_name, 'free_seats' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE available_seats < 0
)
)
