WITH legs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id) AS leg
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN flights USING (flight_id)
    WHERE scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL
        AND status <> 'Cancelled'
)
SELECT
    inbound.arrival_airport AS airport_code,
    inbound.scheduled_arrival::DATE AS date,
    count(*) AS transfers,
    avg(epoch_us(onward.scheduled_departure) - epoch_us(inbound.scheduled_arrival)) / 60e6
        AS avg_layover_minutes,
    count(*) FILTER (onward.actual_departure < inbound.actual_arrival + INTERVAL 30 MINUTE)
        AS at_risk
FROM legs AS inbound
JOIN legs AS onward ON onward.ticket_no = inbound.ticket_no AND onward.leg = inbound.leg + 1
WHERE onward.departure_airport = inbound.arrival_airport
    AND onward.scheduled_departure
        BETWEEN inbound.scheduled_arrival AND inbound.scheduled_arrival + INTERVAL 24 HOUR
GROUP BY ALL
