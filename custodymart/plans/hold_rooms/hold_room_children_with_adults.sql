WITH merged AS (
    SELECT detention_facility_code, stint_id, min(birth_year) AS born,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code ILIKE '%HOLD'
    GROUP BY detention_facility_code, stint_id
), held AS (
    SELECT *, year(book_in) - born < 18 AS is_child FROM merged WHERE book_out > book_in
), stretches AS (
    SELECT *, lead(began) OVER (PARTITION BY detention_facility_code ORDER BY began) AS ended
    FROM (SELECT DISTINCT detention_facility_code, unnest([book_in, book_out]) AS began FROM held)
), with_child AS (
    SELECT detention_facility_code, ended, epoch(ended - began) / 3600 AS span, count(*) FILTER (NOT is_child) AS adults
    FROM stretches
    JOIN held USING (detention_facility_code)
    WHERE book_in <= began AND began < book_out
    GROUP BY detention_facility_code, began, ended
    HAVING bool_or(is_child)
)
SELECT detention_facility_code,
       sum(span) AS hours_with_child,
       coalesce(sum(span) FILTER (adults > 0), 0) AS hours_with_child_and_adult,
       max(adults) AS most_adults_with_child,
       max(ended) FILTER (adults > 0) AS last_together_at
FROM with_child
GROUP BY detention_facility_code
