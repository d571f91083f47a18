-- Flights on 2026-04-14 rolled up over airline, day and flight number.
SELECT al.name AS airline_name, strftime(f.departure_date_time, '%Y/%m/%d') AS departure_day, f.flight_number,
       count(*) AS flight_count,
       CAST(grouping(al.name, strftime(f.departure_date_time, '%Y/%m/%d'), f.flight_number) AS INTEGER) AS grouping_level
FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id JOIN airline al ON ac.airline_id = al.id
WHERE f.departure_date_time >= TIMESTAMP '2026-04-14' AND f.departure_date_time < TIMESTAMP '2026-04-15'
GROUP BY ROLLUP (al.name, strftime(f.departure_date_time, '%Y/%m/%d'), f.flight_number) HAVING count(*) > 0
ORDER BY grouping_level, airline_name NULLS FIRST, departure_day NULLS FIRST, flight_number NULLS FIRST
