SELECT book_date::DATE AS date, count(*) AS num_of_tickets
FROM tickets
LEFT JOIN bookings USING (book_ref)
GROUP BY ALL
ORDER BY date
