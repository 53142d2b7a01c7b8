WITH sales AS (
    SELECT
        fare_conditions,
        amount,
        book_date::DATE AS sold_on,
        CASE
            WHEN status IN ('Departed', 'Arrived')
            THEN coalesce(actual_departure, actual_arrival, scheduled_departure)
            ELSE actual_departure
        END::DATE AS left_on
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN tickets USING (ticket_no)
    JOIN bookings USING (book_ref)
    LEFT JOIN flights USING (flight_id)
), entries AS (
    SELECT fare_conditions, sold_on AS date, coalesce(amount, 0) AS sold, 0 AS flown FROM sales
    UNION ALL
    SELECT fare_conditions, greatest(sold_on, left_on), 0, coalesce(amount, 0)
    FROM sales
    WHERE left_on IS NOT NULL
)
SELECT
    fare_conditions,
    date,
    sum(sold)::DECIMAL(20, 2) AS sold,
    sum(flown)::DECIMAL(20, 2) AS flown,
    (sum(sum(sold - flown)) OVER to_date)::DECIMAL(20, 2) AS unflown
FROM entries
GROUP BY fare_conditions, date
WINDOW to_date AS (PARTITION BY fare_conditions ORDER BY date)
