WITH types AS (
    SELECT aircraft_code, CASE WHEN json_valid(model) THEN model ->> '$.en' END AS model, range_km
    FROM aircrafts_data
),
capacity AS (SELECT aircraft_code, count(*) AS seat_count FROM seats GROUP BY ALL)
SELECT
    (row_number() OVER (ORDER BY seat_count DESC, model, aircraft_code))::INTEGER AS place,
    model,
    range_km,
    seat_count AS seats_available
FROM types
LEFT JOIN capacity USING (aircraft_code)
