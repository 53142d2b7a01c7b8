WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
)
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, airport))::INTEGER AS place,
    airport,
    count(*) AS boarded_passengers
FROM boarding_passes
JOIN flights USING (flight_id)
LEFT JOIN airports ON departure_airport = airport_code
GROUP BY airport
QUALIFY place <= 15
