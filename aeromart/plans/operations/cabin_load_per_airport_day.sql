WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
),
places (flight_id, fare_conditions, is_sold) AS (
    SELECT flight_id, fare_conditions, true FROM (SELECT DISTINCT * FROM ticket_flights)
    UNION ALL
    SELECT flight_id, fare_conditions, false FROM flights JOIN seats USING (aircraft_code)
)
SELECT
    scheduled_departure::DATE AS date,
    airport,
    fare_conditions,
    count(*) FILTER (is_sold) AS passengers,
    count(*) FILTER (NOT is_sold) AS seats,
    100 * count(*) FILTER (is_sold) / nullif(count(*) FILTER (NOT is_sold), 0) AS occupancy_percent
FROM flights
JOIN places USING (flight_id)
LEFT JOIN airports ON departure_airport = airport_code
WHERE fare_conditions IN ('Economy', 'Business', 'Comfort')
GROUP BY ALL
