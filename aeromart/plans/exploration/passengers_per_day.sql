SELECT scheduled_departure::DATE AS date, nullif(count(ticket_no), 0) AS num_of_passengers
FROM flights
FULL JOIN ticket_flights USING (flight_id)
GROUP BY ALL
ORDER BY date
