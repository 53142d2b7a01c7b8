WITH flyable AS (
    SELECT * FROM flights WHERE status <> 'Cancelled' AND scheduled_arrival > scheduled_departure
)
SELECT
    inbound.arrival_airport AS airport_code,
    inbound.scheduled_arrival::DATE AS date,
    count(DISTINCT inbound.flight_id) AS arrivals,
    count(onward.flight_id) AS connections,
    connections / arrivals AS connections_per_arrival
FROM flyable AS inbound
LEFT JOIN flyable AS onward
    ON onward.departure_airport = inbound.arrival_airport
    AND onward.arrival_airport <> inbound.departure_airport
    AND onward.scheduled_departure >= inbound.scheduled_arrival + INTERVAL 45 MINUTE
    AND onward.scheduled_departure <= inbound.scheduled_arrival + INTERVAL 6 HOUR
GROUP BY 1, 2
