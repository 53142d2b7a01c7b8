WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
)
SELECT
    strftime(scheduled_arrival, '%d-%m-%Y') AS date,
    airport AS arrival_airport,
    count(*) AS num_of_flights
FROM flights
LEFT JOIN airports ON flights.arrival_airport = airport_code
GROUP BY 1, 2
