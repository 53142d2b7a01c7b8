WITH flown AS (SELECT DISTINCT scheduled_departure::DATE AS day FROM flights),
booked AS (SELECT DISTINCT book_date::DATE AS day FROM bookings)
SELECT day AS date, flown.day IS NOT NULL AS has_flights, booked.day IS NOT NULL AS has_bookings
FROM flown
FULL JOIN booked USING (day)
WHERE day IS NOT NULL
