WITH curve AS (
    SELECT
        fare_conditions,
        (scheduled_departure::DATE - book_date::DATE)::INTEGER AS days_ahead,
        count(*) AS segments,
        avg(amount) AS avg_amount
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN tickets USING (ticket_no)
    JOIN bookings USING (book_ref)
    JOIN flights USING (flight_id)
    WHERE scheduled_departure IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    100 * sum(segments) OVER (PARTITION BY fare_conditions ORDER BY days_ahead DESC)
        / sum(segments) OVER (PARTITION BY fare_conditions) AS sold_percent
FROM curve
