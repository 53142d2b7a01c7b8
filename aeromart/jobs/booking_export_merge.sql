WITH parts AS (
    SELECT
        *,
        string_split(raw_line, ',') AS fields,
        try_strptime(fields[2][:19], '%Y-%m-%d %H:%M:%S') AS local_time,
        try_cast(fields[2][20:] AS INTEGER) AS offset_hours
    FROM booking_export
),
judged AS (
    SELECT
        *,
        CASE
            WHEN raw_line IS NULL OR raw_line = '' THEN 'blank'
            WHEN raw_line = 'book_ref,book_date,total_amount' THEN 'header'
            WHEN len(fields) <> 3 THEN 'bad_field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9A-Z]{6}') THEN 'bad_book_ref'
            WHEN NOT regexp_full_match(fields[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d')
                OR local_time IS NULL OR year(local_time) < 1 OR abs(offset_hours) > 14
                THEN 'bad_book_date'
            WHEN NOT regexp_full_match(fields[3], '(\d{1,8}\.\d\d)?') THEN 'bad_total_amount'
            ELSE 'loaded'
        END AS outcome
    FROM parts
),
restated AS (
    SELECT
        fields[1] AS book_ref,
        local_time - to_hours(offset_hours) AS new_date,
        try_cast(fields[3] AS DECIMAL(10, 2)) AS new_amount
    FROM judged
    WHERE outcome = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_id DESC) = 1
)
SELECT
    book_ref,
    coalesce(new_date, bookings.book_date) AS book_date,
    if(new_date IS NULL, bookings.total_amount, new_amount) AS total_amount,
    CASE
        WHEN bookings.book_date IS NULL THEN 'inserted'
        WHEN new_date IS NULL THEN 'unchanged'
        WHEN new_date <> bookings.book_date THEN 'updated'
        WHEN new_amount IS DISTINCT FROM bookings.total_amount THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM bookings
FULL JOIN restated USING (book_ref)
