WITH sales AS (
    SELECT flight_id, fare_conditions, count(DISTINCT ticket_no) AS sold
    FROM ticket_flights
    WHERE fare_conditions IN ('Economy', 'Business', 'Comfort')
    GROUP BY ALL
),
cabins AS (SELECT aircraft_code, fare_conditions, count(*) AS size FROM seats GROUP BY ALL)
SELECT
    flight_id,
    fare_conditions,
    sold,
    coalesce(size, 0) AS seats,
    sold - coalesce(size, 0) AS excess
FROM flights
JOIN sales USING (flight_id)
LEFT JOIN cabins USING (aircraft_code, fare_conditions)
WHERE status <> 'Cancelled' AND aircraft_code IN (SELECT aircraft_code FROM seats) AND excess > 0
