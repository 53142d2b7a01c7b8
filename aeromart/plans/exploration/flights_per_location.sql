WITH points AS (
    SELECT
        airport_code,
        regexp_extract_all(coordinates, '-?\d+(\.\d+)?')[1]::DOUBLE AS long,
        regexp_extract_all(coordinates, '-?\d+(\.\d+)?')[2]::DOUBLE AS lat
    FROM airports_data
)
SELECT long, lat, count(*) AS num_of_flights, count(*) / 20 AS marker_size
FROM flights
LEFT JOIN points ON departure_airport = airport_code
GROUP BY ALL
