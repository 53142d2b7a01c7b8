WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
)
SELECT
    scheduled_departure::DATE AS date,
    airport,
    count(*) AS num_of_passengers,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT * FROM ticket_flights)
JOIN flights USING (flight_id)
LEFT JOIN airports ON departure_airport = airport_code
WHERE scheduled_departure IS NOT NULL
GROUP BY ALL
