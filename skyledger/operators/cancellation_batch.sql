-- Cancel requests decided in request order per booking.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'cancel'),
legs AS (SELECT rf.id AS leg_id, rf.reservation_id, f.departure_date_time FROM reservation_flight rf JOIN flight f ON rf.flight_id = f.id),
earliest AS (SELECT reservation_id, min(departure_date_time) AS earliest_departure FROM legs GROUP BY 1),
seats AS (SELECT l.reservation_id, count(DISTINCT rp.id) AS seats FROM legs l JOIN reservation_passenger rp ON rp.reservation_flight_id = l.leg_id GROUP BY 1),
lastpay AS (SELECT r.id AS reservation_id, arg_max(p.amount, p.id) AS amount FROM reservation r, UNNEST(r.payments) AS u(p) GROUP BY 1),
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
