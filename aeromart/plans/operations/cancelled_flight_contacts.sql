SELECT DISTINCT
    flight_id,
    ticket_no,
    book_ref,
    passenger_name,
    CASE WHEN json_valid(contact_data) THEN contact_data ->> '$.phone' END AS phone,
    CASE WHEN json_valid(contact_data) THEN contact_data ->> '$.email' END AS email,
    coalesce(phone, email) IS NOT NULL AS reachable
FROM flights
JOIN ticket_flights USING (flight_id)
LEFT JOIN tickets USING (ticket_no)
WHERE status = 'Cancelled'
