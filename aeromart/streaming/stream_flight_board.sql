WITH winners AS (
    SELECT *
    FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, update_id DESC) = 1
),
counts AS (SELECT flight_id, count(DISTINCT update_id) AS updates FROM flight_updates GROUP BY ALL)
SELECT
    flight_id,
    flight_no,
    departure_airport,
    status,
    scheduled_departure,
    actual_departure,
    changed_at,
    updates
FROM winners
JOIN counts USING (flight_id)
WHERE NOT is_deleted
