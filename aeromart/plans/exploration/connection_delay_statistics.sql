WITH cities AS (
    SELECT airport_code, CASE WHEN json_valid(city) THEN city ->> '$.en' END AS city
    FROM airports_data
),
connected AS (
    SELECT flights.*, origin.city || '-' || destination.city AS connection
    FROM flights
    LEFT JOIN cities AS origin ON origin.airport_code = departure_airport
    LEFT JOIN cities AS destination ON destination.airport_code = arrival_airport
),
-- Mean delays in whole hundredths of a second, where a half is exact as a double.
hundredths AS (
    SELECT
        connection,
        round(sum(epoch_us(actual_departure) - epoch_us(scheduled_departure)) / (count(*) * 10000))
            AS departure,
        round(sum(epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / (count(*) * 10000))
            AS arrival
    FROM connected
    WHERE scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL
        AND actual_departure IS NOT NULL AND actual_arrival IS NOT NULL
    GROUP BY connection
),
measures (measure) AS (
    VALUES
        ('departure_delay_seconds'),
        ('arrival_delay_seconds'),
        ('departure_delay_minutes'),
        ('arrival_delay_minutes')
),
delays (measure, delay) AS (
    SELECT 'departure_delay_seconds', departure / 100 FROM hundredths
    UNION ALL SELECT 'arrival_delay_seconds', arrival / 100 FROM hundredths
    UNION ALL SELECT 'departure_delay_minutes', round(departure / 60) / 100 FROM hundredths
    UNION ALL SELECT 'arrival_delay_minutes', round(arrival / 60) / 100 FROM hundredths
)
SELECT
    measure,
    count(delay) AS count,
    avg(delay) AS mean,
    stddev_samp(delay) AS stddev,
    min(delay) AS min,
    quantile_cont(delay, 0.25) AS p25,
    quantile_cont(delay, 0.5) AS p50,
    quantile_cont(delay, 0.75) AS p75,
    max(delay) AS max
FROM measures
LEFT JOIN delays USING (measure)
GROUP BY measure
