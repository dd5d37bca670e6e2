WITH lasting AS (
    SELECT unique_identifier, stint_id, min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND unique_identifier IS NOT NULL AND stint_id IS NOT NULL
    GROUP BY unique_identifier, stint_id
    HAVING book_out > book_in
)
SELECT DISTINCT ON (unique_identifier, s.stint_id)
       unique_identifier, s.stint_id, s.book_in AS book_in_date_time, earlier.stint_id AS earlier_stint_id,
       epoch(least(s.book_out, earlier.book_out) - s.book_in) / 3600 AS overlap_hours
FROM lasting s
JOIN lasting earlier USING (unique_identifier)
WHERE (earlier.book_in, earlier.book_out, earlier.stint_id) < (s.book_in, s.book_out, s.stint_id)
  AND s.book_in < earlier.book_out
ORDER BY earlier.book_out DESC, earlier.stint_id DESC
