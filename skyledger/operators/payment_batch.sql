-- Payment requests: the first request of a booking stored as exactly 'Pending' is accepted.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'payment'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY reservation_id ORDER BY request_id) AS n FROM req),
trav AS (SELECT rf.reservation_id, count(DISTINCT rp.id) AS travellers FROM reservation_passenger rp
         JOIN reservation_flight rf ON rp.reservation_flight_id = rf.id GROUP BY 1),
d AS (SELECT q.request_id, q.reservation_id,
             coalesce(r.status = 'Pending' AND q.n = 1 AND q.reservation_id IS NOT NULL, false) AS accepted, t.travellers
      FROM ranked q LEFT JOIN reservation r ON q.reservation_id = r.id LEFT JOIN trav t ON t.reservation_id = q.reservation_id)
SELECT request_id, reservation_id, accepted, CASE WHEN accepted THEN NULL ELSE 'not_pending' END AS reason,
       CAST(CASE WHEN accepted THEN coalesce(travellers, 0) ELSE 0 END AS INTEGER) AS tickets_issued
FROM d
