SELECT stint_id, stay_id, unique_identifier, book_in_date_time, book_out_date_time,
       detention_facility_code, state, bond_posted_date, bond_posted_amount, detention_release_reason
FROM detention_stints
WHERE NOT likely_duplicate
