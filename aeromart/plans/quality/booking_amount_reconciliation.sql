WITH totals AS (
    SELECT
        book_ref,
        total_amount,
        count(flight_id) AS segments,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS segment_amount
    FROM bookings
    LEFT JOIN tickets USING (book_ref)
    LEFT JOIN (SELECT DISTINCT * FROM ticket_flights) USING (ticket_no)
    GROUP BY ALL
)
SELECT *, (total_amount - segment_amount)::DECIMAL(21, 2) AS difference
FROM totals
WHERE total_amount IS DISTINCT FROM segment_amount
