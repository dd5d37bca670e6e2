SELECT DISTINCT ON (arrest_id)
       arrest_id, stint_id, detention_facility_code, book_in_date_time,
       epoch(book_in_date_time - apprehension_date_time) / 3600 AS hours_to_book_in,
       if(book_in_date_time IS NULL, NULL, coalesce(detention_facility_code ILIKE '%HOLD', false)) AS to_hold_room
FROM arrests a
LEFT JOIN (FROM detention_stints WHERE NOT likely_duplicate) s
       ON s.unique_identifier = a.unique_identifier
      AND book_in_date_time BETWEEN apprehension_date_time AND apprehension_date_time + INTERVAL 168 HOUR
ORDER BY book_in_date_time, stint_id NULLS LAST, detention_facility_code NULLS LAST
