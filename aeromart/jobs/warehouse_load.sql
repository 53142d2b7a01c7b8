WITH filled AS (
    SELECT 'aircrafts_data' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM aircrafts_data
    UNION ALL BY NAME
    SELECT 'airports_data' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM airports_data
    UNION ALL BY NAME
    SELECT 'boarding_passes' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM boarding_passes
    UNION ALL BY NAME
    SELECT 'bookings' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM bookings
    UNION ALL BY NAME
    SELECT 'flights' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM flights
    UNION ALL BY NAME
    SELECT 'seats' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM seats
    UNION ALL BY NAME
    SELECT 'ticket_flights' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ticket_flights
    UNION ALL BY NAME
    SELECT 'tickets' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM tickets
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count
FROM (
    UNPIVOT filled
    ON COLUMNS(* EXCLUDE (table_name, row_count))
    INTO NAME column_name VALUE filled_count
)
