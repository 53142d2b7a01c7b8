WITH active AS (
    SELECT DISTINCT passenger_id, date_trunc('month', book_date)::DATE AS month
    FROM tickets
    JOIN bookings USING (book_ref)
    WHERE passenger_id IS NOT NULL
),
cohorts AS (SELECT passenger_id, min(month) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INTEGER AS months_later,
    count(*) AS passengers,
    100 * count(*) / any_value(size) AS retained_percent
FROM active
JOIN cohorts USING (passenger_id)
JOIN sizes USING (cohort_month)
GROUP BY ALL
