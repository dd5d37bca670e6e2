WITH variants AS (
    SELECT upper(trim(detention_facility_code, ' ')) AS clean_code,
           detention_facility_code, detention_facility, state, count(*) AS stint_rows
    FROM detention_stints
    WHERE detention_facility_code IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       stint_rows / sum(stint_rows) OVER (PARTITION BY clean_code) AS row_share,
       row_number() OVER (
           PARTITION BY clean_code
           ORDER BY stint_rows DESC, detention_facility_code, detention_facility NULLS LAST, state NULLS LAST
       ) = 1 AS preferred
FROM variants
QUALIFY count(*) OVER (PARTITION BY clean_code) >= 2
