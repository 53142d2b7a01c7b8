WITH states AS (
    SELECT DISTINCT flight_id, changed_at, update_id, if(is_deleted, 'Deleted', status) AS state
    FROM flight_updates
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY flight_id ORDER BY changed_at, update_id) AS step,
        row_number() OVER (PARTITION BY flight_id, state ORDER BY changed_at, update_id) AS visit
    FROM states
)
SELECT
    flight_id,
    (row_number() OVER periods)::INTEGER AS period_no,
    state,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER periods AS valid_to,
    count(*) AS updates
FROM islands
GROUP BY flight_id, state, step - visit
WINDOW periods AS (PARTITION BY flight_id ORDER BY min(step))
