-- Flights with negative free seats.
SELECT 'flight' AS table_name, 'free_seats' AS rule, CAST(id AS VARCHAR) AS key FROM flight WHERE available_seats < 0
