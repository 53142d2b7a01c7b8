SELECT
    departure_airport,
    (row_number() OVER (airport ORDER BY count(*) DESC, arrival_airport))::INTEGER AS place,
    arrival_airport,
    count(*) AS passengers,
    100 * count(*) / sum(count(*)) OVER airport AS share_percent
FROM (SELECT DISTINCT * FROM ticket_flights)
JOIN flights USING (flight_id)
GROUP BY departure_airport, arrival_airport
WINDOW airport AS (PARTITION BY departure_airport)
QUALIFY place <= 5
