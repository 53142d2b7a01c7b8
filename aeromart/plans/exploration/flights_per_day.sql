SELECT scheduled_departure::DATE AS date, count(*) AS num_of_flights
FROM flights
GROUP BY ALL
ORDER BY date
