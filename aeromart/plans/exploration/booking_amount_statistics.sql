SELECT
    count(total_amount) AS count,
    avg(total_amount) AS mean,
    stddev_samp(total_amount) AS stddev,
    min(total_amount) AS min,
    max(total_amount) AS max
FROM bookings
