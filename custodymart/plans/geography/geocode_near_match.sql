WITH unlocated AS (
    SELECT address_full, lower(trim(regexp_replace(address_full, ' +', ' ', 'g'), ' ')) AS spelling
    FROM offices
    WHERE address_full IS NOT NULL
    GROUP BY address_full
    HAVING count(*) FILTER (NOT isnan(office_latitude) AND NOT isnan(office_longitude)) = 0
), entries AS (
    SELECT *, lower(trim(regexp_replace(address_full, ' +', ' ', 'g'), ' ')) AS spelling
    FROM gazetteer
    WHERE NOT isnan(latitude) AND NOT isnan(longitude)
), same_postal_code AS (
    SELECT u.address_full, e.address_full AS matched_address, latitude, longitude,
           regexp_extract_all(u.spelling, '(?s).') AS ours, regexp_extract_all(e.spelling, '(?s).') AS theirs,
           list_sort(list_distinct(ours || theirs)) AS alphabet
    FROM unlocated u
    JOIN entries e ON string_split(u.spelling, ' ')[-1] = string_split(e.spelling, ' ')[-1]
), measured AS (
    -- levenshtein counts bytes, so each code point of a pair is first replaced by a one-byte stand-in.
    SELECT address_full, matched_address, latitude, longitude,
           levenshtein(
               array_to_string([chr(list_position(alphabet, letter)) FOR letter IN ours], ''),
               array_to_string([chr(list_position(alphabet, letter)) FOR letter IN theirs], '')
           )::INTEGER AS edit_distance
    FROM same_postal_code
)
SELECT DISTINCT ON (address_full) address_full, matched_address, edit_distance, latitude, longitude
FROM unlocated
LEFT JOIN (FROM measured WHERE edit_distance <= 2) USING (address_full)
ORDER BY address_full, edit_distance, matched_address, latitude, longitude
