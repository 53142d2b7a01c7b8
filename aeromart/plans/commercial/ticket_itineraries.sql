WITH legs AS (
    SELECT *, row_number() OVER trip AS leg, lag(arrival_airport) OVER trip AS came_to
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN flights USING (flight_id)
    WHERE scheduled_departure IS NOT NULL
    WINDOW trip AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)
)
SELECT
    ticket_no,
    count(*) AS legs,
    string_agg(departure_airport || '-' || arrival_airport, ',' ORDER BY leg) AS route,
    arg_min(departure_airport, leg) AS origin,
    arg_max(arrival_airport, leg) AS destination,
    min(scheduled_departure) AS first_departure,
    count(*) FILTER (came_to <> departure_airport) AS gaps,
    count(*) > 1 AND origin = destination AS is_round_trip,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
FROM legs
GROUP BY ticket_no
