WITH daily AS (
    SELECT
        departure_airport,
        scheduled_departure::DATE AS date,
        count(DISTINCT flight_id) AS flown,
        count(ticket_no) AS carried
    FROM flights
    LEFT JOIN (SELECT DISTINCT * FROM ticket_flights) USING (flight_id)
    WHERE scheduled_departure IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        departure_airport,
        unnest(generate_series(min(daily.date), max(daily.date), INTERVAL 1 DAY))::DATE AS date
    FROM daily
    GROUP BY departure_airport
),
weeks AS (
    SELECT
        departure_airport,
        date,
        coalesce(flown, 0) AS flights,
        coalesce(carried, 0) AS passengers,
        coalesce(sum(flown) OVER week, 0)::BIGINT AS flights_7d,
        coalesce(sum(carried) OVER week, 0)::BIGINT AS passengers_7d
    FROM calendar
    LEFT JOIN daily USING (departure_airport, date)
    WINDOW week AS (PARTITION BY departure_airport ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT
    weeks.*,
    100 * (weeks.passengers_7d - earlier.passengers_7d) / nullif(earlier.passengers_7d, 0)
        AS week_change_percent
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.departure_airport = weeks.departure_airport AND earlier.date = weeks.date - 7
