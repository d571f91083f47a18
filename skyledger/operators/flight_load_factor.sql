-- Per flight with a known aircraft: live travellers, seated travellers, seats, load factor.
WITH trav AS (SELECT DISTINCT ON (id) id, reservation_flight_id, travel_type FROM reservation_passenger),
per_flight AS (
  SELECT rf.flight_id, count(*) AS booked,
         sum(CASE WHEN lower(trim(t.travel_type)) IN ('inlap', 'lap') THEN 0 ELSE 1 END) AS seated
  FROM trav t JOIN reservation_flight rf ON t.reservation_flight_id = rf.id
  JOIN reservation r ON r.id = rf.reservation_id
  WHERE lower(trim(r.status)) <> 'cancelled'
  GROUP BY 1
)
SELECT f.id AS flight_id, ac.airline_id, ac.total_seats,
       CAST(coalesce(p.booked, 0) AS BIGINT) AS booked_travellers,
       CAST(coalesce(p.seated, 0) AS BIGINT) AS seated_travellers,
       CASE WHEN ac.total_seats > 0 THEN coalesce(p.seated, 0)::DOUBLE / ac.total_seats END AS load_factor,
       coalesce(p.seated, 0) > ac.total_seats AS overbooked
FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id LEFT JOIN per_flight p ON p.flight_id = f.id
