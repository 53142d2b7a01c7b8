WITH landed AS (
    SELECT
        flight_id,
        arrival_airport,
        scheduled_arrival::DATE AS date,
        date_diff('second', scheduled_arrival, actual_arrival) AS delay
    FROM flights
    WHERE scheduled_arrival IS NOT NULL AND actual_arrival IS NOT NULL
), over_flights AS (
    SELECT arrival_airport, date, count(*) AS flights, avg(delay) / 60 AS minutes_per_flight
    FROM landed
    GROUP BY ALL
), over_passengers AS (
    SELECT
        arrival_airport,
        date,
        count(*) AS passengers,
        avg(delay) / 60 AS minutes_per_passenger,
        sum(delay) FILTER (delay > 0) / 3600 AS hours_lost,
        count(*) FILTER (delay >= 3 * 3600) AS long_delayed
    FROM landed
    JOIN (SELECT DISTINCT * FROM ticket_flights) USING (flight_id)
    GROUP BY ALL
)
SELECT
    arrival_airport,
    date,
    flights,
    coalesce(passengers, 0) AS passengers,
    minutes_per_flight,
    minutes_per_passenger,
    coalesce(hours_lost, 0) AS hours_lost,
    coalesce(long_delayed, 0) AS long_delayed
FROM over_flights
LEFT JOIN over_passengers USING (arrival_airport, date)
