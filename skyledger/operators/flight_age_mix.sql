-- Travellers per band on airline 34's BI103 on 2026-12-20, then the total.
WITH counted AS (
  SELECT p.age_category_id AS band_id, count(DISTINCT rp.id) AS n
  FROM reservation_passenger rp
  JOIN reservation_flight rf ON rp.reservation_flight_id = rf.id
  JOIN flight f ON rf.flight_id = f.id
  JOIN aircraft ac ON f.aircraft_id = ac.id
  JOIN passenger p ON rp.passenger_id = p.id
  WHERE ac.airline_id = 34 AND f.flight_number = 'BI103'
    AND f.departure_date_time >= TIMESTAMP '2026-12-20' AND f.departure_date_time < TIMESTAMP '2026-12-21'
  GROUP BY 1
), bands AS (
  SELECT c.category_name, coalesce(n, 0) AS traveller_count FROM age_category c LEFT JOIN counted ON counted.band_id = c.id
)
SELECT category_name, CAST(traveller_count AS BIGINT) AS traveller_count FROM bands
UNION ALL SELECT 'All Categories', CAST(sum(traveller_count) AS BIGINT) FROM bands
