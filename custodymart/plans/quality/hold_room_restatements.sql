WITH per_release AS (
    SELECT DISTINCT ON (stint_id, published_at)
           stint_id, published_at, book_out_date_time AS book_out, book_in_date_time AS book_in,
           detention_facility_code AS code, detention_release_reason AS reason
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), judged AS (
    SELECT stint_id, published_at, struct_pack(book_out, book_in, code, reason) AS tracked,
           coalesce(
               code ILIKE '%HOLD' AND epoch(book_out - book_in) / 3600 >= if(book_out < TIMESTAMP '2025-06-24', 12, 72),
               false
           ) AS is_breach
    FROM per_release
), changes AS (
    SELECT published_at, is_breach, lag(is_breach, 1, false) OVER by_release AS was_breach
    FROM judged
    WINDOW by_release AS (PARTITION BY stint_id ORDER BY published_at)
    QUALIFY (is_breach OR was_breach) AND tracked IS DISTINCT FROM lag(tracked) OVER by_release
)
SELECT published_at,
       count(*) FILTER (NOT was_breach) AS added,
       count(*) FILTER (was_breach AND is_breach) AS revised,
       count(*) FILTER (NOT is_breach) AS withdrawn
FROM changes
GROUP BY published_at
