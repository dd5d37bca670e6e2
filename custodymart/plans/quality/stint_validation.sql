WITH tested AS (
    SELECT list_filter([
        if(coalesce(trim(stint_id, ' '), '') = '', 'missing_stint_id', NULL),
        if(coalesce(trim(unique_identifier, ' '), '') = '', 'missing_person', NULL),
        if(coalesce(trim(detention_facility_code, ' '), '') = '', 'missing_facility', NULL),
        if(book_in_date_time IS NULL, 'missing_book_in', NULL),
        if(likely_duplicate IS NULL, 'missing_duplicate_flag', NULL),
        if(book_out_date_time < book_in_date_time, 'negative_duration', NULL),
        if(year(book_in_date_time) - birth_year NOT BETWEEN 0 AND 110, 'impossible_age', NULL),
        if(bond_posted_amount <= 0 OR NOT isfinite(bond_posted_amount), 'bad_bond_amount', NULL),
        if(final_order_yes_no NOT IN ('YES', 'NO'), 'bad_final_order', NULL)
    ], lambda name: name IS NOT NULL) AS failed
    FROM detention_stints
), rules AS (
    SELECT unnest([
        'missing_stint_id', 'missing_person', 'missing_facility', 'missing_book_in', 'missing_duplicate_flag',
        'negative_duration', 'impossible_age', 'bad_bond_amount', 'bad_final_order', 'any'
    ]) AS rule
), counts AS (
    SELECT rule, (
        SELECT count(*) FROM tested WHERE if(rule = 'any', len(failed) > 0, list_contains(failed, rule))
    ) AS failed_rows
    FROM rules
)
SELECT *, failed_rows / nullif((SELECT count(*) FROM tested), 0) AS failed_share
FROM counts
