WITH travel AS (
    SELECT *
    FROM tickets
    LEFT JOIN (SELECT DISTINCT * FROM ticket_flights) USING (ticket_no)
    LEFT JOIN flights USING (flight_id)
    WHERE passenger_id IS NOT NULL
),
usual AS (
    SELECT passenger_id, departure_airport AS usual_airport
    FROM travel
    WHERE departure_airport IS NOT NULL
    GROUP BY passenger_id, departure_airport
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY count(*) DESC, usual_airport) = 1
)
SELECT
    passenger_id,
    first(passenger_name ORDER BY ticket_no DESC) AS passenger_name,
    count(DISTINCT book_ref) AS bookings,
    count(DISTINCT ticket_no) AS tickets,
    count(flight_id) AS segments,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS spend,
    min(scheduled_departure) AS first_departure,
    max(scheduled_departure) AS last_departure,
    usual_airport
FROM travel
LEFT JOIN usual USING (passenger_id)
GROUP BY passenger_id, usual_airport
