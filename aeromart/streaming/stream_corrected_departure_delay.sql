WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
),
winners AS (
    SELECT *
    FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, update_id DESC) = 1
),
corrected AS (
    SELECT * FROM flights ANTI JOIN winners USING (flight_id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT is_deleted
)
SELECT
    scheduled_departure::DATE AS date,
    airport,
    count(*) AS departed,
    avg(date_diff('second', scheduled_departure, actual_departure)) / 60 AS avg_delay_in_minutes
FROM corrected
LEFT JOIN airports ON departure_airport = airport_code
WHERE scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL
GROUP BY ALL
