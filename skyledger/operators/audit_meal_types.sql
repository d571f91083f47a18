-- Menu meals of a type outside the four allowed ones.
WITH meals AS (SELECT UNNEST(a.meals, recursive := true) FROM airline a)
SELECT 'airline_meal' AS table_name, 'meal_type' AS rule, CAST(id AS VARCHAR) AS key FROM meals
WHERE meal_type NOT IN ('Refreshment', 'Single meal', 'Multi meal', 'Special meal')
