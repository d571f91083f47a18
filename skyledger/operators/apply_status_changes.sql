-- Status-change requests merged into bookings: before and after images.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'status_change')
SELECT r.id AS reservation_id, r.status AS status_before, arg_max(q.new_status, q.request_id) AS status_after,
       count(*) AS changes_applied
FROM req q JOIN reservation r ON r.id = q.reservation_id WHERE q.new_status IS NOT NULL
GROUP BY r.id, r.status
