WITH sizes AS (
    SELECT count(*) AS size FROM bookings LEFT JOIN tickets USING (book_ref) GROUP BY book_ref
)
SELECT
    count(*) AS count,
    avg(size) AS mean,
    stddev_samp(size) AS stddev,
    min(size) AS min,
    max(size) AS max
FROM sizes
