WITH delays AS (
    SELECT *, (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60e6 AS delay
    FROM flights
    WHERE scheduled_departure IS NOT NULL
)
SELECT
    departure_airport,
    date_trunc('month', scheduled_departure)::DATE AS month,
    count(*) AS flights,
    count(*) FILTER (status = 'Cancelled') AS cancelled,
    count(delay) AS departed,
    100 * avg((delay <= 15)::INTEGER) AS on_time_percent,
    quantile_cont(delay, 0.5) AS median_delay_minutes,
    quantile_cont(delay, 0.9) AS p90_delay_minutes
FROM delays
GROUP BY ALL
