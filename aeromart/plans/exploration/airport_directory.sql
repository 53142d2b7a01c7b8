SELECT
    airport_code,
    CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport_name,
    CASE WHEN json_valid(city) THEN city ->> '$.en' END AS city,
    coordinates,
    timezone,
    regexp_extract_all(coordinates, '-?\d+(\.\d+)?')[1]::DOUBLE AS long,
    regexp_extract_all(coordinates, '-?\d+(\.\d+)?')[2]::DOUBLE AS lat
FROM airports_data
