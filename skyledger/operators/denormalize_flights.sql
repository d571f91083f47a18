-- Flights with their aircraft's airline id.
SELECT f.*, ac.airline_id FROM flight f LEFT JOIN aircraft ac ON f.aircraft_id = ac.id
