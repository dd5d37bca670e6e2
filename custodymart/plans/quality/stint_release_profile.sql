WITH wide AS (
    SELECT published_at,
           count(*) AS row_count,
           [count(COLUMNS(* EXCLUDE published_at)), count(DISTINCT COLUMNS(* EXCLUDE published_at))]
    FROM detention_stints
    GROUP BY published_at
)
SELECT published_at, column_name, row_count,
       row_count - counts[1] AS null_count,
       counts[2] AS distinct_count,
       null_count / row_count AS null_share,
       lag(null_share) OVER (PARTITION BY column_name ORDER BY published_at) AS previous_null_share
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (published_at, row_count)) INTO NAME column_name VALUE counts)
