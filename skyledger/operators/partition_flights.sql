-- Flights per departure year, flagging 2026 as the current year.
SELECT CAST(year(departure_date_time) AS INTEGER) AS departure_year, year(departure_date_time) = 2026 AS is_current,
       count(*) AS flight_count
FROM flight GROUP BY 1, 2
