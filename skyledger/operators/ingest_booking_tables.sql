-- Rows written per normalised table: exact repeats once, nested lists as their own tables.
SELECT 'age_category' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, category_name, min_age, max_age FROM age_category)
UNION ALL SELECT 'cabin_class' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, name, description FROM cabin_class)
UNION ALL SELECT 'service' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, name, description FROM service)
UNION ALL SELECT 'airline' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, name, country, restrict_under12_travel_alone, max_passengers_per_booking FROM airline)
UNION ALL SELECT 'aircraft' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, airline_id, code, total_seats, first_class_seats, business_class_seats, economy_class_seats FROM aircraft)
UNION ALL SELECT 'city_code' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT code, city_name, country FROM city_code)
UNION ALL SELECT 'flight' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, aircraft_id, flight_number, departure_city_code, arrival_city_code, departure_date_time, arrival_date_time, duration, available_seats FROM flight)
UNION ALL SELECT 'passenger' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, first_name, last_name, date_of_birth, passport_number, email, age_category_id FROM passenger)
UNION ALL SELECT 'reservation' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, reservation_date, status, trip_type, reservation_made_by, number_of_passengers FROM reservation)
UNION ALL SELECT 'reservation_flight' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, reservation_id, flight_id FROM reservation_flight)
UNION ALL SELECT 'reservation_passenger' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT id, reservation_flight_id, passenger_id, class_id, travel_type FROM reservation_passenger)
UNION ALL SELECT 'airline_class', count(*) FROM (SELECT DISTINCT airline_id, e.id, e.class_id, e.price, e.carry_on_weight_limit, e.checked_weight_limit FROM (SELECT p.id AS airline_id, UNNEST(p.fares) AS e FROM airline p))
UNION ALL SELECT 'airline_meal', count(*) FROM (SELECT DISTINCT airline_id, e.id, e.name, e.meal_type, e.price, e.vegetarian FROM (SELECT p.id AS airline_id, UNNEST(p.meals) AS e FROM airline p))
UNION ALL SELECT 'airline_service', count(*) FROM (SELECT DISTINCT airline_id, e.id, e.service_id, e.price FROM (SELECT p.id AS airline_id, UNNEST(p.services) AS e FROM airline p))
UNION ALL SELECT 'airline_age_category', count(*) FROM (SELECT DISTINCT airline_id, e.id, e.category_id, e.price FROM (SELECT p.id AS airline_id, UNNEST(p.age_prices) AS e FROM airline p))
UNION ALL SELECT 'additional_checked_baggage', count(*) FROM (SELECT DISTINCT airline_id, e.id, e.baggage_limit, e.price FROM (SELECT p.id AS airline_id, UNNEST(p.baggage_options) AS e FROM airline p))
UNION ALL SELECT 'credit_account', count(*) FROM (SELECT DISTINCT passenger_id, e.id, e.balance FROM (SELECT p.id AS passenger_id, UNNEST(p.credit_accounts) AS e FROM passenger p))
UNION ALL SELECT 'payment', count(*) FROM (SELECT DISTINCT reservation_id, e.id, e.amount, e.payment_date FROM (SELECT p.id AS reservation_id, UNNEST(p.payments) AS e FROM reservation p))
UNION ALL SELECT 'cancellation', count(*) FROM (SELECT DISTINCT reservation_id, e.id, e.cancellation_date FROM (SELECT p.id AS reservation_id, UNNEST(p.cancellations) AS e FROM reservation p))
UNION ALL SELECT 'reservation_additional_baggage', count(*) FROM (SELECT DISTINCT reservation_flight_id, e.id, e.additional_baggage_id FROM (SELECT p.id AS reservation_flight_id, UNNEST(p.baggage) AS e FROM reservation_flight p))
UNION ALL SELECT 'reservation_service', count(*) FROM (SELECT DISTINCT reservation_passenger_id, e.id, e.service_id FROM (SELECT p.id AS reservation_passenger_id, UNNEST(p.services) AS e FROM reservation_passenger p))
UNION ALL SELECT 'reservation_meal', count(*) FROM (SELECT DISTINCT reservation_passenger_id, e.id, e.meal_id FROM (SELECT p.id AS reservation_passenger_id, UNNEST(p.meals) AS e FROM reservation_passenger p))
UNION ALL SELECT 'ticket', count(*) FROM (SELECT DISTINCT reservation_passenger_id, e.id, e.check_in_status, e.seat_number FROM (SELECT p.id AS reservation_passenger_id, UNNEST(p.tickets) AS e FROM reservation_passenger p))
UNION ALL SELECT 'cancellation_refund', count(*) FROM (SELECT DISTINCT cancellation_id, e.id, e.passenger_id, e.amount, e.expiration_date FROM (SELECT c.id AS cancellation_id, UNNEST(c.refunds) AS e FROM (SELECT UNNEST(r.cancellations) AS c FROM reservation r)))
UNION ALL SELECT 'payment_requests', count(*) FROM (SELECT DISTINCT * FROM booking_request) WHERE kind = 'payment'
UNION ALL SELECT 'cancel_requests', count(*) FROM (SELECT DISTINCT * FROM booking_request) WHERE kind = 'cancel'
UNION ALL SELECT 'rebook_requests', count(*) FROM (SELECT DISTINCT * FROM booking_request) WHERE kind = 'rebook'
UNION ALL SELECT 'new_legs', count(*) FROM (SELECT DISTINCT * FROM booking_request) WHERE kind = 'new_leg'
UNION ALL SELECT 'status_changes', count(*) FROM (SELECT DISTINCT * FROM booking_request) WHERE kind = 'status_change'
