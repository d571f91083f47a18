-- Passengers whose passport starts with HN0.
SELECT id, first_name, last_name, date_of_birth, email, passport_number FROM passenger
WHERE starts_with(passport_number, 'HN0')
