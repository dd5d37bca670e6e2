WITH latest AS (
    SELECT DISTINCT ON (stint_id)
           stint_id, published_at, book_out_date_time, book_in_date_time, detention_facility_code
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
SELECT detention_facility_code,
       count(*) FILTER (book_out_date_time IS NULL) AS open_stints,
       count(book_out_date_time) AS closed_stints,
       min(book_in_date_time) FILTER (book_out_date_time IS NULL) AS oldest_open_book_in
FROM latest
GROUP BY detention_facility_code
