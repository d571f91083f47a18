-- Customers by month of first booking and months since in which they booked.
WITH b AS (SELECT reservation_made_by AS c, date_trunc('month', reservation_date) AS m FROM reservation WHERE reservation_made_by <> 1),
f AS (SELECT c, min(m) AS first_m FROM b GROUP BY c)
SELECT CAST(first_m AS DATE) AS first_month, CAST(date_diff('month', first_m, m) AS INT) AS months_later, count(DISTINCT c) AS customers
FROM b JOIN f USING (c) GROUP BY 1, 2
