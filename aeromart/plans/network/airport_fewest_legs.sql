WITH RECURSIVE links AS (
    SELECT DISTINCT departure_airport AS origin, arrival_airport AS destination
    FROM flights
    WHERE status <> 'Cancelled'
),
walks AS (
    SELECT origin, destination, 1 AS length FROM links
    UNION
    SELECT walks.origin, links.destination, length + 1
    FROM walks
    JOIN links ON links.origin = walks.destination
    -- A shortest chain leaves no airport twice.
    WHERE length < (SELECT count(DISTINCT origin) FROM links)
)
SELECT origin, destination, min(length) AS legs
FROM walks
WHERE origin <> destination
GROUP BY ALL
