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
)
SELECT
    line_id,
    outcome,
    CASE WHEN outcome = 'loaded' THEN fields[1] END AS book_ref,
    CASE WHEN outcome = 'loaded' THEN local_time - to_hours(offset_hours) END AS book_date,
    CASE WHEN outcome = 'loaded' THEN try_cast(fields[3] AS DECIMAL(10, 2)) END AS total_amount
FROM judged
