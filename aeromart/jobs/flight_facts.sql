WITH cities AS (
    SELECT airport_code, CASE WHEN json_valid(city) THEN city ->> '$.en' END AS city
    FROM airports_data
),
types AS (
    SELECT aircraft_code, CASE WHEN json_valid(model) THEN model ->> '$.en' END AS model, range_km
    FROM aircrafts_data
),
capacity AS (SELECT aircraft_code, count(*) AS seat_count FROM seats GROUP BY ALL),
sold AS (
    SELECT flight_id, count(*) AS segments, sum(amount) AS takings
    FROM (SELECT DISTINCT * FROM ticket_flights)
    GROUP BY ALL
),
checked_in AS (
    SELECT flight_id, count(DISTINCT ticket_no) AS passes FROM boarding_passes GROUP BY ALL
)
SELECT
    flight_id,
    scheduled_departure::DATE AS date,
    origin.city AS departure_city,
    destination.city AS arrival_city,
    model,
    coalesce(seat_count, 0) AS seats,
    coalesce(segments, 0) AS passengers,
    coalesce(passes, 0) AS boarded,
    coalesce(takings, 0)::DECIMAL(20, 2) AS revenue,
    date_diff('second', scheduled_departure, actual_departure) AS departure_delay_seconds,
    date_diff('second', scheduled_arrival, actual_arrival) AS arrival_delay_seconds
FROM flights
LEFT JOIN sold USING (flight_id)
LEFT JOIN checked_in USING (flight_id)
LEFT JOIN types USING (aircraft_code)
LEFT JOIN capacity USING (aircraft_code)
LEFT JOIN cities AS origin ON origin.airport_code = departure_airport
LEFT JOIN cities AS destination ON destination.airport_code = arrival_airport
