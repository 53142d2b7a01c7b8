WITH airports AS (
    SELECT
        airport_code,
        CASE WHEN json_valid(airport_name) THEN airport_name ->> '$.en' END AS airport
    FROM airports_data
),
sold AS (SELECT flight_id, count(*) AS passengers FROM ticket_flights GROUP BY ALL),
capacity AS (
    SELECT aircraft_code, count(*) AS seat_count
    FROM seats
    JOIN aircrafts_data USING (aircraft_code)
    GROUP BY ALL
),
cabin_seats AS (
    SELECT
        aircraft_code,
        sum(1) FILTER (fare_conditions = 'Economy') AS economy,
        sum(1) FILTER (fare_conditions = 'Business') AS business,
        sum(1) FILTER (fare_conditions = 'Comfort') AS comfort
    FROM seats
    GROUP BY aircraft_code
    HAVING economy > 0
),
cabin_sales AS (
    SELECT
        flight_id,
        sum(1) FILTER (fare_conditions = 'Economy') AS economy,
        sum(1) FILTER (fare_conditions = 'Business') AS business,
        sum(1) FILTER (fare_conditions = 'Comfort') AS comfort
    FROM ticket_flights
    GROUP BY flight_id
    HAVING economy > 0
),
departures AS (
    SELECT flights.*, scheduled_departure::DATE AS date, airport
    FROM flights
    LEFT JOIN airports ON departure_airport = airport_code
),
occupancy AS (
    SELECT date, airport, 100 * sum(passengers) / sum(seat_count) AS avg_occupancy_percent
    FROM departures
    LEFT JOIN sold USING (flight_id)
    LEFT JOIN capacity USING (aircraft_code)
    GROUP BY ALL
),
cabins AS (
    SELECT
        date,
        airport,
        100 * sum(taken.economy) / sum(offered.economy) AS avg_occ_economy_percent,
        100 * sum(taken.business) / sum(offered.business) AS avg_occ_business_percent,
        100 * sum(taken.comfort) / sum(offered.comfort) AS avg_occ_comfort_percent
    FROM departures
    JOIN cabin_seats AS offered USING (aircraft_code)
    LEFT JOIN cabin_sales AS taken USING (flight_id)
    GROUP BY ALL
),
booked AS (
    SELECT book_date::DATE AS date, airport, count(*) AS num_of_bookings
    FROM bookings
    JOIN tickets USING (book_ref)
    JOIN ticket_flights USING (ticket_no)
    JOIN departures USING (flight_id)
    GROUP BY ALL
),
traffic AS (
    SELECT
        date,
        airport,
        avg(date_diff('second', scheduled_departure, actual_departure)) / 60
            AS avg_delay_in_minutes,
        sum(passengers)::BIGINT AS num_of_passengers,
        count(*) AS num_of_flights
    FROM departures
    LEFT JOIN sold USING (flight_id)
    GROUP BY ALL
)
SELECT *
FROM occupancy
LEFT JOIN cabins USING (date, airport)
LEFT JOIN booked USING (date, airport)
LEFT JOIN traffic USING (date, airport)
