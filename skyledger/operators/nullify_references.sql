-- References to the withdrawn Infant band (id 1) that are cleared.
SELECT 'passenger' AS table_name, 'age_category_id' AS column_name, id AS key, age_category_id AS old_value
FROM passenger WHERE age_category_id = 1
