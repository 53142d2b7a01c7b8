WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
),
cabin_seats AS (
    SELECT
        aircraft_code,
        sum(1) FILTER (fare_conditions = 'Economy') AS economy,
        sum(1) FILTER (fare_conditions = 'Business') AS business,
        sum(1) FILTER (fare_conditions = 'Comfort') AS comfort
    FROM seats
    GROUP BY aircraft_code
    HAVING economy > 0
),
cabin_sales AS (
    SELECT
        flight_id,
        sum(1) FILTER (fare_conditions = 'Economy') AS economy,
        sum(1) FILTER (fare_conditions = 'Business') AS business,
        sum(1) FILTER (fare_conditions = 'Comfort') AS comfort
    FROM ticket_flights
    GROUP BY flight_id
    HAVING economy > 0
)
SELECT
    scheduled_departure::DATE AS date,
    airport,
    100 * sum(sold.economy) / sum(offered.economy) AS avg_occ_economy_percent,
    100 * sum(sold.business) / sum(offered.business) AS avg_occ_business_percent,
    100 * sum(sold.comfort) / sum(offered.comfort) AS avg_occ_comfort_percent
FROM flights
JOIN cabin_seats AS offered USING (aircraft_code)
LEFT JOIN cabin_sales AS sold USING (flight_id)
RIGHT JOIN airports ON departure_airport = airport_code
GROUP BY ALL
