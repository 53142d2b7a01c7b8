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
means AS (
    SELECT
        strftime(scheduled_departure, '%d-%m-%Y') AS date,
        airport,
        avg(100 * passengers / seat_count) AS mean
    FROM flights
    LEFT JOIN sold USING (flight_id)
    LEFT JOIN capacity USING (aircraft_code)
    LEFT JOIN airports ON departure_airport = airport_code
    GROUP BY ALL
)
SELECT
    date,
    airport,
    mean AS avg_occupancy_percent,
    format(
        '{:,.2f}',
        if(abs(mean * 100 % 1 - 0.5) <= 1e-7, 2 * round(mean * 50), round(mean * 100)) / 100
    ) AS avg_occupancy_text
FROM means
