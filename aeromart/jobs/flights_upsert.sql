WITH winners AS (
    SELECT *
    FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM flights ANTI JOIN winners USING (flight_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, is_deleted) FROM winners WHERE NOT is_deleted
