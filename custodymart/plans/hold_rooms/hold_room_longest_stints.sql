WITH merged AS (
    SELECT detention_facility_code, stint_id,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code ILIKE '%HOLD'
    GROUP BY detention_facility_code, stint_id
)
SELECT detention_facility_code,
       row_number() OVER (
           PARTITION BY detention_facility_code ORDER BY book_out - book_in DESC, book_in, stint_id
       )::INTEGER AS rank_no,
       stint_id, book_in AS book_in_date_time, book_out AS book_out_date_time,
       epoch(book_out - book_in) / 3600 AS hours_held
FROM merged
WHERE book_out >= book_in
QUALIFY rank_no <= 10
