WITH flyable AS (
    SELECT * FROM flights WHERE status <> 'Cancelled' AND scheduled_arrival > scheduled_departure
), at_departure AS (
    SELECT leaving.flight_id, count(*) AS airborne
    FROM flyable AS leaving
    JOIN flyable AS flying
        ON flying.aircraft_code = leaving.aircraft_code
        AND flying.scheduled_departure <= leaving.scheduled_departure
        AND flying.scheduled_arrival > leaving.scheduled_departure
    GROUP BY ALL
)
SELECT
    aircraft_code,
    scheduled_departure::DATE AS date,
    count(*) AS flights,
    sum(epoch_us(scheduled_arrival) - epoch_us(scheduled_departure)) / 3600e6 AS scheduled_hours,
    max(airborne) AS peak_airborne
FROM flyable
JOIN at_departure USING (flight_id)
GROUP BY ALL
