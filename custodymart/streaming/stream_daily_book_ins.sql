SELECT detention_facility_code,
       book_in_date_time::DATE AS book_in_date,
       count(DISTINCT stint_id) AS book_ins,
       count(DISTINCT stint_id) FILTER (year(book_in_date_time) - birth_year < 18) AS child_book_ins
FROM detention_stints
WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND book_in_date_time IS NOT NULL
GROUP BY ALL
