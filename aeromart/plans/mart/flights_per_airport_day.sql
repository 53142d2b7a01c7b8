WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
)
SELECT scheduled_departure::DATE AS date, airport, count(*) AS num_of_flights
FROM flights
LEFT JOIN airports ON departure_airport = airport_code
GROUP BY ALL
