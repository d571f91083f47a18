-- Passengers whose passport starts with HN0, all flat columns.
SELECT id, first_name, last_name, date_of_birth, passport_number, email, age_category_id FROM passenger
WHERE starts_with(passport_number, 'HN0')
