-- Flights per airline and departure year.
SELECT ac.airline_id, al.name AS airline_name, CAST(year(f.departure_date_time) AS INTEGER) AS departure_year,
       count(*) AS flight_count
FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id JOIN airline al ON al.id = ac.airline_id
GROUP BY 1, 2, 3
