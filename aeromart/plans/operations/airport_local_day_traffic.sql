WITH movements (airport_code, time, leaves) AS (
    SELECT departure_airport, scheduled_departure, true FROM flights WHERE status <> 'Cancelled'
    UNION ALL
    SELECT arrival_airport, scheduled_arrival, false FROM flights WHERE status <> 'Cancelled'
),
zones AS (
    SELECT airport_code, timezone AS zone
    FROM airports_data
    WHERE timezone IN (SELECT name FROM pg_timezone_names())
),
hours AS (
    SELECT
        airport_code,
        date_trunc('hour', timezone(coalesce(zone, 'UTC'), timezone('UTC', time))) AS local_hour,
        count(*) FILTER (leaves) AS leaving,
        count(*) FILTER (NOT leaves) AS arriving
    FROM movements
    LEFT JOIN zones USING (airport_code)
    WHERE time IS NOT NULL
    GROUP BY ALL
)
SELECT
    airport_code,
    local_hour::DATE AS local_date,
    sum(leaving)::BIGINT AS departures,
    sum(arriving)::BIGINT AS arrivals,
    first(hour(local_hour) ORDER BY leaving + arriving DESC, local_hour)::INTEGER AS peak_hour,
    max(leaving + arriving) AS peak_movements
FROM hours
GROUP BY ALL
