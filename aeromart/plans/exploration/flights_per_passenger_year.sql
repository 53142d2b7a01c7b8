WITH entries AS (
    SELECT year(scheduled_departure)::INTEGER AS year, passenger_id, count(*) AS taken
    FROM tickets
    LEFT JOIN ticket_flights USING (ticket_no)
    LEFT JOIN flights USING (flight_id)
    GROUP BY ALL
)
SELECT year, avg(taken) AS avg_flights
FROM entries
GROUP BY year
