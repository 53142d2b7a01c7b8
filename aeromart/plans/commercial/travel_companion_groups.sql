WITH RECURSIVE links AS (
    SELECT DISTINCT one.passenger_id, other.passenger_id AS companion
    FROM tickets AS one
    JOIN tickets AS other USING (book_ref)
    WHERE one.passenger_id IS NOT NULL AND other.passenger_id IS NOT NULL
),
linked AS (
    SELECT * FROM links
    UNION
    SELECT linked.passenger_id, links.companion
    FROM linked
    JOIN links ON links.passenger_id = linked.companion
)
SELECT
    passenger_id,
    min(companion) AS group_id,
    count(*) OVER (PARTITION BY min(companion)) AS group_size
FROM linked
GROUP BY passenger_id
