-- NULLs in required columns and nested fields (one row per row and column).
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
