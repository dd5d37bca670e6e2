WITH merged AS (
    SELECT detention_facility_code, stint_id, min(unique_identifier) AS person,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code ILIKE '%HOLD'
    GROUP BY detention_facility_code, stint_id
)
SELECT detention_facility_code, stint_id, person AS unique_identifier, book_in AS book_in_date_time,
       epoch(TIMESTAMP '2026-01-01' - book_in) / 3600 AS hours_open,
       (
           SELECT min(s.book_in_date_time)
           FROM detention_stints s
           WHERE NOT s.likely_duplicate AND s.unique_identifier = m.person
             AND s.stint_id <> m.stint_id AND s.book_in_date_time > m.book_in
       ) AS next_book_in
FROM merged m
WHERE book_out IS NULL AND hours_open >= 72
