WITH tidied AS (
    SELECT
        ticket_no,
        passenger_id,
        nullif(trim(regexp_replace(lower(passenger_name), '\s+', ' ', 'g')), '') AS name,
        if(json_valid(contact_data), contact_data, '{}') AS details,
        nullif(lower(trim(unnest([details ->> '$.phone', details ->> '$.email']))), '') AS contact
    FROM tickets
), candidates AS (
    SELECT lacking.ticket_no, list_distinct(list(other.passenger_id)) AS ids
    FROM tidied AS lacking
    LEFT JOIN tidied AS other USING (name, contact)
    WHERE lacking.passenger_id IS NULL
    GROUP BY ALL
)
SELECT
    ticket_no,
    CASE len(ids) WHEN 1 THEN ids[1] END AS passenger_id,
    CASE len(ids) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS outcome
FROM candidates
