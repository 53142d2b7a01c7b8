SELECT
    ticket_no,
    flight_id,
    any_value(fare_conditions) AS fare_conditions,
    any_value(amount) AS amount,
    count(*) AS copies
FROM ticket_flights
GROUP BY ticket_no, flight_id
