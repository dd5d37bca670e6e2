SELECT DISTINCT arrest_id, stint_id, detention_facility_code, book_in_date_time,
       epoch(book_in_date_time - apprehension_date_time) / 3600 AS hours_to_book_in
FROM arrests
JOIN detention_stints USING (unique_identifier)
WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code ILIKE '%HOLD'
  AND hours_to_book_in BETWEEN 0 AND 48
