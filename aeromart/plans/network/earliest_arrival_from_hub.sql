WITH RECURSIVE usable AS (
    SELECT * FROM flights WHERE status <> 'Cancelled' AND scheduled_arrival > scheduled_departure
),
hub AS (
    SELECT departure_airport AS code FROM usable GROUP BY ALL ORDER BY count(*) DESC, code LIMIT 1
),
starts AS (
    SELECT DISTINCT scheduled_departure::DATE AS start_date, code
    FROM usable
    JOIN hub ON departure_airport = code
),
reached (start_date, airport_code, arrival) AS (
    SELECT start_date, arrival_airport, scheduled_arrival
    FROM starts
    JOIN usable ON departure_airport = code
    WHERE scheduled_departure >= start_date AND scheduled_arrival <= start_date + INTERVAL 72 HOUR
    UNION
    SELECT start_date, arrival_airport, scheduled_arrival
    FROM reached
    JOIN usable ON departure_airport = airport_code
    WHERE scheduled_departure >= arrival + INTERVAL 45 MINUTE
        AND scheduled_arrival <= start_date + INTERVAL 72 HOUR
)
SELECT start_date, airport_code, min(arrival) AS earliest_arrival
FROM reached
WHERE airport_code NOT IN (SELECT code FROM hub)
GROUP BY ALL
