WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
),
sold AS (SELECT flight_id, count(*) AS passengers FROM ticket_flights GROUP BY ALL),
capacity AS (
    SELECT aircraft_code, count(*) AS seat_count
    FROM seats
    JOIN aircrafts_data USING (aircraft_code)
    GROUP BY ALL
),
loads AS (
    SELECT *, date_trunc('month', scheduled_departure)::DATE AS month
    FROM flights
    JOIN airports ON departure_airport = airport_code
    LEFT JOIN sold USING (flight_id)
    LEFT JOIN capacity USING (aircraft_code)
    WHERE scheduled_departure IS NOT NULL AND airport IS NOT NULL
)
SELECT
    ['airport_month', 'airport', 'month', 'total'][grouping(airport, month) + 1] AS level,
    airport,
    month,
    count(*) AS num_of_flights,
    coalesce(sum(passengers), 0)::BIGINT AS num_of_passengers,
    avg(date_diff('second', scheduled_departure, actual_departure)) / 60 AS avg_delay_in_minutes,
    100 * sum(passengers) / sum(seat_count) AS avg_occupancy_percent
FROM loads
GROUP BY CUBE (airport, month)
HAVING count(*) > 0
