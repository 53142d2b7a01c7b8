WITH points AS (
    SELECT
        airport_code,
        regexp_extract_all(coordinates, '-?\d+(\.\d+)?')[1]::DOUBLE AS long,
        regexp_extract_all(coordinates, '-?\d+(\.\d+)?')[2]::DOUBLE AS lat
    FROM airports_data
)
SELECT
    long,
    lat,
    nullif(count(ticket_no), 0) AS boarded_passengers,
    nullif(count(ticket_no), 0) / 1000 AS marker_size
FROM flights
LEFT JOIN boarding_passes USING (flight_id)
LEFT JOIN points ON departure_airport = airport_code
GROUP BY ALL
