WITH activity AS (
    SELECT ticket_no, book_date AS time FROM tickets JOIN bookings USING (book_ref)
    UNION ALL
    SELECT ticket_no, scheduled_departure FROM ticket_flights JOIN flights USING (flight_id)
), judged AS (
    SELECT *, ticket_no IN (
        SELECT ticket_no FROM activity GROUP BY ticket_no HAVING max(time) < TIMESTAMP '2024-02-01'
    ) AS erased
    FROM tickets
)
SELECT
    ticket_no,
    book_ref,
    CASE WHEN NOT erased THEN passenger_id END AS passenger_id,
    CASE WHEN NOT erased THEN passenger_name END AS passenger_name,
    CASE WHEN NOT erased THEN contact_data END AS contact_data,
    erased
FROM judged
