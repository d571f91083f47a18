-- Outcome counts of one delivery of the whole request feed, by kind, acceptance and reason.
WITH pay_decided AS (
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'payment'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY reservation_id ORDER BY request_id) AS n FROM req),
trav AS (SELECT rf.reservation_id, count(DISTINCT rp.id) AS travellers FROM reservation_passenger rp
         JOIN reservation_flight rf ON rp.reservation_flight_id = rf.id GROUP BY 1),
d AS (SELECT q.request_id, q.reservation_id, q.amount,
             coalesce(r.status = 'Pending' AND q.n = 1 AND q.reservation_id IS NOT NULL, false) AS accepted, t.travellers
      FROM ranked q LEFT JOIN reservation r ON q.reservation_id = r.id LEFT JOIN trav t ON t.reservation_id = q.reservation_id)
SELECT request_id, reservation_id, accepted, CASE WHEN accepted THEN NULL ELSE 'not_pending' END AS reason, amount,
       CAST(CASE WHEN accepted THEN coalesce(travellers, 0) ELSE 0 END AS INTEGER) AS tickets_issued
FROM d
),
cancel_decided AS (
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'cancel'),
legs AS (SELECT rf.id AS leg_id, rf.reservation_id, f.departure_date_time FROM reservation_flight rf JOIN flight f ON rf.flight_id = f.id),
earliest AS (SELECT reservation_id, min(departure_date_time) AS earliest_departure FROM legs GROUP BY 1),
seats AS (SELECT l.reservation_id, count(DISTINCT rp.id) AS seats FROM legs l JOIN reservation_passenger rp ON rp.reservation_flight_id = l.leg_id GROUP BY 1),
stored_pay AS (SELECT r.id AS reservation_id, p.id AS pid, p.amount FROM reservation r, UNNEST(r.payments) AS u(p)),
new_pay AS (SELECT reservation_id, 1e18 + request_id AS pid, amount FROM pay_decided WHERE accepted),
lastpay AS (SELECT reservation_id, arg_max(amount, pid) AS amount FROM (SELECT * FROM stored_pay UNION ALL SELECT * FROM new_pay) GROUP BY 1),
acct AS (SELECT ps.id AS passenger_id, min(a.id) AS account_id FROM passenger ps, UNNEST(ps.credit_accounts) AS u(a) GROUP BY 1),
d AS (
  SELECT q.request_id, q.reservation_id, q.requested_at, e.earliest_departure, s.seats, lp.amount AS last_amount, ac.account_id,
         (r.id IS NULL OR e.earliest_departure IS NULL) AS no_flights,
         coalesce(r.status = 'Cancelled', false) AS stored_cancelled,
         coalesce(date_diff('hour', date_trunc('hour', q.requested_at), date_trunc('hour', e.earliest_departure)) >= 24, false) AS due
  FROM req q LEFT JOIN reservation r ON q.reservation_id = r.id LEFT JOIN earliest e ON e.reservation_id = q.reservation_id
  LEFT JOIN seats s ON s.reservation_id = q.reservation_id LEFT JOIN lastpay lp ON lp.reservation_id = q.reservation_id
  LEFT JOIN acct ac ON ac.passenger_id = r.reservation_made_by
),
c AS (SELECT *, NOT no_flights AND NOT stored_cancelled AND NOT (due AND last_amount IS NULL) AS candidate FROM d),
f AS (SELECT reservation_id, min(request_id) AS first_ok FROM c WHERE candidate GROUP BY 1),
o AS (SELECT c.*, coalesce(c.request_id = f.first_ok, false) AS accepted, f.first_ok FROM c LEFT JOIN f ON f.reservation_id = c.reservation_id)
SELECT request_id, reservation_id, accepted,
       CASE WHEN no_flights THEN 'no_flights' WHEN stored_cancelled OR request_id > first_ok THEN 'already_cancelled'
            WHEN NOT accepted THEN 'no_payment' END AS reason,
       earliest_departure,
       CAST(CASE WHEN accepted AND due THEN last_amount END AS DECIMAL(10,2)) AS refund_amount,
       CASE WHEN accepted AND due THEN CAST(CAST(requested_at AS DATE) + INTERVAL 1 YEAR AS DATE) END AS refund_expiration,
       CASE WHEN accepted AND due THEN account_id END AS credited_account_id,
       CAST(CASE WHEN accepted THEN coalesce(seats, 0) ELSE 0 END AS INTEGER) AS seats_released
FROM o
),
rebook_decided AS (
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
),
new_leg_decided AS (
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'new_leg'),
d AS (
  SELECT q.request_id, q.reservation_id, q.flight_id, ac.airline_id,
         CASE WHEN r.id IS NULL OR f.id IS NULL THEN 'unknown_reference'
              WHEN r.number_of_passengers > al.max_passengers_per_booking THEN 'party_size' END AS reason
  FROM req q LEFT JOIN reservation r ON r.id = q.reservation_id LEFT JOIN flight f ON f.id = q.flight_id
  LEFT JOIN aircraft ac ON ac.id = f.aircraft_id LEFT JOIN airline al ON al.id = ac.airline_id
)
SELECT request_id, reservation_id, flight_id, airline_id, reason IS NULL AS accepted, reason FROM d
),
sc_req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'status_change'),
sc_first AS (
  SELECT q.reservation_id, min(q.request_id) AS request_id FROM sc_req q JOIN reservation r ON r.id = q.reservation_id
  WHERE q.new_status = 'Cancelled' AND (q.old_status IS NULL OR q.old_status <> 'Cancelled') GROUP BY 1
),
rebooked AS (
  SELECT rf.id, coalesce(m.new_flight_id, rf.flight_id) AS flight_id, rf.reservation_id FROM reservation_flight rf
  LEFT JOIN (SELECT reservation_flight_id, arg_max(new_flight_id, request_id) AS new_flight_id FROM rebook_decided
             WHERE accepted GROUP BY 1) m ON m.reservation_flight_id = rf.id
),
with_seats AS (
  SELECT DISTINCT l.reservation_id FROM rebooked l JOIN flight f ON f.id = l.flight_id
  JOIN reservation_passenger rp ON rp.reservation_flight_id = l.id
),
sc_decided AS (
  SELECT q.request_id, s.request_id IS NOT NULL AS accepted,
         CASE WHEN s.request_id IS NULL THEN 'no_change' END AS reason
  FROM sc_req q LEFT JOIN (SELECT f.request_id FROM sc_first f JOIN with_seats w ON w.reservation_id = f.reservation_id) s
  ON s.request_id = q.request_id
),
outcomes AS (
  SELECT 'payment' AS kind, accepted, reason FROM pay_decided
  UNION ALL SELECT 'cancel', accepted, reason FROM cancel_decided
  UNION ALL SELECT 'rebook', accepted, reason FROM rebook_decided
  UNION ALL SELECT 'new_leg', accepted, reason FROM new_leg_decided
  UNION ALL SELECT 'status_change', accepted, reason FROM sc_decided
)
SELECT kind, accepted, reason, count(*) AS request_count FROM outcomes GROUP BY 1, 2, 3
