SELECT aircraft_code, count(*) AS num_of_flights
FROM flights
GROUP BY ALL
