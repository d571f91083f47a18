-- Strings longer than their declared maximum and decimals beyond their declared precision.
SELECT DISTINCT * FROM (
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
