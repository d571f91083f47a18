-- Rebook requests checked for same route and at most one year's shift.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'rebook')
SELECT q.request_id, q.reservation_flight_id, rf.flight_id AS old_flight_id, q.flight_id AS new_flight_id,
       reason IS NULL AS accepted, reason
FROM (
  SELECT q.*, CASE
    WHEN o.id IS NULL OR n.id IS NULL OR n.departure_city_code IS NULL OR n.arrival_city_code IS NULL
         OR n.departure_city_code IS DISTINCT FROM o.departure_city_code
         OR n.arrival_city_code IS DISTINCT FROM o.arrival_city_code THEN 'route'
    WHEN abs(year(n.departure_date_time) - year(o.departure_date_time)) > 1
         OR abs(year(n.arrival_date_time) - year(o.arrival_date_time)) > 1 THEN 'dates' END AS reason
  FROM req q LEFT JOIN reservation_flight rf0 ON rf0.id = q.reservation_flight_id
  LEFT JOIN flight o ON o.id = rf0.flight_id LEFT JOIN flight n ON n.id = q.flight_id
) q LEFT JOIN reservation_flight rf ON rf.id = q.reservation_flight_id
