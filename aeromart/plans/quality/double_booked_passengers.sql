WITH legs AS (
    SELECT DISTINCT passenger_id, flight_id, scheduled_departure, scheduled_arrival
    FROM ticket_flights
    JOIN tickets USING (ticket_no)
    JOIN flights USING (flight_id)
    WHERE status <> 'Cancelled' AND scheduled_arrival > scheduled_departure
)
SELECT
    passenger_id,
    later.flight_id,
    earlier.flight_id AS other_flight_id,
    (
        epoch_us(least(later.scheduled_arrival, earlier.scheduled_arrival))
        - epoch_us(later.scheduled_departure)
    ) / 60e6 AS overlap_minutes
FROM legs AS later
JOIN legs AS earlier USING (passenger_id)
WHERE (earlier.scheduled_departure, earlier.flight_id)
    < (later.scheduled_departure, later.flight_id)
    AND earlier.scheduled_arrival > later.scheduled_departure
QUALIFY row_number() OVER (
    PARTITION BY passenger_id, later.flight_id
    ORDER BY earlier.scheduled_arrival DESC, earlier.flight_id DESC
) = 1
