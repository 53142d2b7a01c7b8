WITH types AS (
    SELECT aircraft_code, CASE WHEN json_valid(model) THEN model ->> '$.en' END AS model, range_km
    FROM aircrafts_data
)
SELECT
    (row_number() OVER (ORDER BY range_km DESC, model, aircraft_code))::INTEGER AS place,
    model,
    range_km
FROM types
