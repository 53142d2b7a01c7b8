WITH recorded AS (
    SELECT flight_id, aircraft_code
    FROM flights
    WHERE status = 'Arrived' AND flight_id IN (SELECT flight_id FROM boarding_passes)
), offers AS (
    SELECT aircraft_code, seat_no, fare_conditions, flight_id, min(boarding_no) AS boarding_no
    FROM seats
    LEFT JOIN recorded USING (aircraft_code)
    LEFT JOIN boarding_passes USING (flight_id, seat_no)
    GROUP BY ALL
)
SELECT
    aircraft_code,
    seat_no,
    fare_conditions,
    count(flight_id) AS flights,
    count(boarding_no) AS taken,
    avg(boarding_no) AS avg_boarding_no,
    100 * count(boarding_no) / nullif(count(flight_id), 0) AS taken_percent
FROM offers
GROUP BY ALL
