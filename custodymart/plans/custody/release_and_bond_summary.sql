WITH taken AS (
    SELECT DISTINCT stint_id, state,
           year(book_out_date_time)::INTEGER AS book_out_year,
           coalesce(nullif(lower(trim(detention_release_reason, ' ')), ''), 'unknown') AS release_reason,
           bond_posted_amount AS amount,
           isfinite(amount) AND amount > 0 AS is_bond
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND book_out_date_time IS NOT NULL
)
SELECT state, book_out_year, release_reason,
       count(DISTINCT stint_id) AS stints,
       stints / sum(stints) OVER (PARTITION BY state, book_out_year) AS stint_share,
       count(*) FILTER (is_bond) AS bonds,
       coalesce(sum(amount) FILTER (is_bond), 0) AS bond_total,
       median(amount) FILTER (is_bond) AS bond_median
FROM taken
GROUP BY state, book_out_year, release_reason
