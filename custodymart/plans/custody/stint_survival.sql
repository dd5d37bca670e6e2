WITH merged AS (
    SELECT detention_facility_code, stint_id,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code IS NOT NULL
    GROUP BY detention_facility_code, stint_id
), exits AS (
    SELECT if(detention_facility_code ILIKE '%HOLD', 'hold_room', 'other') AS facility_kind,
           year(book_in)::INTEGER AS book_in_year,
           floor(epoch(coalesce(book_out, TIMESTAMP '2026-01-01') - book_in) / 86400)::INTEGER AS day_no,
           count(book_out) AS ended,
           count(*) - count(book_out) AS censored
    FROM merged
    WHERE day_no >= 0
    GROUP BY ALL
), risks AS (
    SELECT *, sum(ended + censored) OVER (
        PARTITION BY facility_kind, book_in_year ORDER BY day_no DESC
    )::BIGINT AS at_risk
    FROM exits
)
SELECT facility_kind, book_in_year, day_no, at_risk, ended, censored,
       product(1 - ended / at_risk) OVER (PARTITION BY facility_kind, book_in_year ORDER BY day_no) AS survival
FROM risks
