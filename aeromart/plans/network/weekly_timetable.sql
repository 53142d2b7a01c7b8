WITH dated AS (
    SELECT *, strftime(scheduled_departure, '%H:%M') AS departs
    FROM flights
    WHERE scheduled_departure IS NOT NULL
), counted AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY flight_no, departure_airport, arrival_airport, departs, aircraft_code
        ) AS uses
    FROM dated
), services AS (
    SELECT
        flight_no,
        departure_airport,
        arrival_airport,
        departs,
        list(isodow(scheduled_departure)) AS weekdays,
        min(scheduled_departure)::DATE AS first_date,
        max(scheduled_departure)::DATE AS last_date,
        first(aircraft_code ORDER BY uses DESC, aircraft_code) AS usual_aircraft,
        count(*) AS flights,
        count(*) FILTER (status = 'Cancelled') AS cancelled
    FROM counted
    GROUP BY ALL
)
SELECT * REPLACE (
    array_to_string([if(day IN weekdays, day::VARCHAR, '.') FOR day IN range(1, 8)], '') AS weekdays
)
FROM services
