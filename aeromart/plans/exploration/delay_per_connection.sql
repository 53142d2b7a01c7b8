WITH cities AS (
    SELECT airport_code, CASE WHEN json_valid(city) THEN city ->> '$.en' END AS city
    FROM airports_data
),
connected AS (
    SELECT flights.*, origin.city || '-' || destination.city AS connection
    FROM flights
    LEFT JOIN cities AS origin ON origin.airport_code = departure_airport
    LEFT JOIN cities AS destination ON destination.airport_code = arrival_airport
),
-- Mean delays in whole hundredths of a second, where a half is exact as a double.
hundredths AS (
    SELECT
        connection,
        round(sum(epoch_us(actual_departure) - epoch_us(scheduled_departure)) / (count(*) * 10000))
            AS departure,
        round(sum(epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / (count(*) * 10000))
            AS arrival
    FROM connected
    WHERE scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL
        AND actual_departure IS NOT NULL AND actual_arrival IS NOT NULL
    GROUP BY connection
)
SELECT
    connection,
    departure / 100 AS departure_delay_seconds,
    arrival / 100 AS arrival_delay_seconds,
    round(departure / 60) / 100 AS departure_delay_minutes,
    round(arrival / 60) / 100 AS arrival_delay_minutes
FROM hundredths
