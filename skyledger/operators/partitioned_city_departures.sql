-- 2026 departures from Markacy, flight columns only.
SELECT f.* FROM flight f JOIN city_code c ON f.departure_city_code = c.code
WHERE c.city_name = 'Markacy' AND year(f.departure_date_time) = 2026
