SELECT flight_id, 'missing_schedule' AS rule FROM flights
WHERE scheduled_departure IS NULL OR scheduled_arrival IS NULL
UNION ALL
SELECT flight_id, 'schedule_order' FROM flights WHERE scheduled_arrival <= scheduled_departure
UNION ALL
SELECT flight_id, 'actual_order' FROM flights WHERE actual_arrival <= actual_departure
UNION ALL
SELECT flight_id, 'missing_actual' FROM flights
WHERE status = 'Arrived' AND (actual_departure IS NULL OR actual_arrival IS NULL)
UNION ALL
SELECT flight_id, 'same_airport' FROM flights WHERE departure_airport = arrival_airport
UNION ALL
SELECT flight_id, 'unknown_status' FROM flights
WHERE status NOT IN ('Scheduled', 'On Time', 'Delayed', 'Departed', 'Arrived', 'Cancelled')
