WITH legs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id) AS leg
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN flights USING (flight_id)
    WHERE scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL
        AND status <> 'Cancelled'
),
numbered AS (
    SELECT
        onward.*,
        count(*) FILTER (inbound.leg IS NULL)
            OVER (PARTITION BY onward.ticket_no ORDER BY onward.leg) AS journey
    FROM legs AS onward
    LEFT JOIN legs AS inbound
        ON onward.ticket_no = inbound.ticket_no
        AND onward.leg = inbound.leg + 1
        AND onward.departure_airport = inbound.arrival_airport
        AND onward.scheduled_departure
            BETWEEN inbound.scheduled_arrival AND inbound.scheduled_arrival + INTERVAL 24 HOUR
),
journeys AS (
    SELECT
        arg_min(departure_airport, leg) AS origin,
        arg_max(arrival_airport, leg) AS destination,
        count(*) AS length,
        sum(amount) AS price
    FROM numbered
    GROUP BY ticket_no, journey
)
SELECT
    origin,
    destination,
    count(*) AS journeys,
    count(*) FILTER (length = 1) AS nonstop_journeys,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM journeys
GROUP BY ALL
