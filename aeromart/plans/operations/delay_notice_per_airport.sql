WITH latest AS (
    SELECT *
    FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, update_id DESC) = 1
), late AS (
    SELECT
        departure_airport,
        (
            SELECT max(epoch_us(latest.scheduled_departure) - epoch_us(earlier.changed_at)) / 60e6
            FROM flight_updates AS earlier
            WHERE earlier.flight_id = latest.flight_id
                AND earlier.status = 'Delayed' AND NOT earlier.is_deleted
                AND earlier.changed_at < latest.scheduled_departure
        ) AS notice
    FROM latest
    WHERE NOT is_deleted AND actual_departure > scheduled_departure + INTERVAL 15 MINUTE
)
SELECT
    departure_airport,
    count(*) AS late_departures,
    count(notice) AS announced,
    100 * count(notice) / count(*) AS announced_percent,
    avg(notice) AS avg_notice_minutes
FROM late
GROUP BY ALL
