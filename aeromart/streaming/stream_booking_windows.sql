WITH memberships AS (
    SELECT
        time_bucket(INTERVAL 6 HOUR, book_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        total_amount AS amount
    FROM bookings
)
SELECT
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS bookings,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
    max(amount) AS max_amount
FROM memberships
GROUP BY window_start
