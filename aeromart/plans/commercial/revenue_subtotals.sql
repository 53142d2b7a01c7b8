WITH segments AS (
    SELECT *, date_trunc('month', scheduled_departure)::DATE AS month
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN flights USING (flight_id)
    WHERE scheduled_departure IS NOT NULL AND status <> 'Cancelled'
)
SELECT
    departure_airport,
    month,
    fare_conditions,
    count(*) AS segments,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
    avg(amount) AS avg_amount
FROM segments
GROUP BY CUBE (departure_airport, month, fare_conditions)
HAVING count(*) > 0
