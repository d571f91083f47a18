-- Menu meals no traveller ordered.
WITH meals AS (SELECT UNNEST(a.meals, recursive := true) FROM airline a),
ordered AS (SELECT UNNEST(rp.meals, recursive := true) FROM reservation_passenger rp)
SELECT m.id AS meal_id, m.name, m.meal_type, m.price FROM meals m
WHERE NOT EXISTS (SELECT 1 FROM ordered o WHERE o.meal_id = m.id)
