-- 2026 departures from Markacy with the city's columns.
SELECT f.*, c.code, c.city_name, c.country
FROM flight f JOIN city_code c ON f.departure_city_code = c.code
WHERE c.city_name = 'Markacy' AND year(f.departure_date_time) = 2026
