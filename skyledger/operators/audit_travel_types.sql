-- Travellers whose travel type is neither InLap nor InSeat.
SELECT DISTINCT 'reservation_passenger' AS table_name, 'travel_type' AS rule, CAST(id AS VARCHAR) AS key
FROM reservation_passenger WHERE travel_type NOT IN ('InLap', 'InSeat')
