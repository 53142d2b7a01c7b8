WITH timed AS (
    SELECT
        departure_airport,
        arrival_airport,
        date_diff('microsecond', scheduled_departure, scheduled_arrival) / 6e7 AS allowed,
        date_diff('microsecond', actual_departure, actual_arrival) / 6e7 AS taken
    FROM flights
    WHERE scheduled_arrival > scheduled_departure AND actual_arrival > actual_departure
)
SELECT
    departure_airport,
    arrival_airport,
    count(*) AS flights,
    100 * avg((taken > allowed)::INT) AS overrun_percent,
    avg(allowed) AS scheduled_minutes,
    quantile_cont(taken, 0.8) AS needed_minutes,
    avg(allowed) - quantile_cont(taken, 0.8) AS padding_minutes
FROM timed
GROUP BY ALL
