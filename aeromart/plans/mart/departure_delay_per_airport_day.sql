WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
)
SELECT
    scheduled_departure::DATE AS date,
    airport,
    avg(date_diff('second', scheduled_departure, actual_departure)) / 60 AS avg_delay_in_minutes
FROM flights
LEFT JOIN airports ON departure_airport = airport_code
WHERE scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL
GROUP BY ALL
