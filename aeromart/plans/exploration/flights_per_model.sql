WITH types AS (
    SELECT aircraft_code, CASE WHEN json_valid(model) THEN model ->> '$.en' END AS model, range_km
    FROM aircrafts_data
)
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, model, aircraft_code))::INTEGER AS place,
    model,
    count(*) AS num_of_flights
FROM flights
LEFT JOIN types USING (aircraft_code)
GROUP BY aircraft_code, model
