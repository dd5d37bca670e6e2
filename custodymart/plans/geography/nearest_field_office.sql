WITH sites AS (
    SELECT DISTINCT ON (address_full, sub_office)
           address_full, sub_office, office_latitude AS lat, office_longitude AS lon
    FROM offices
    WHERE address_full IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    ORDER BY ALL
), distances AS (
    SELECT s.address_full, f.address_full AS nearest_address,
           pow(sin(radians(f.lat - s.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - s.lon) / 2), 2) AS haversine
    FROM sites s
    LEFT JOIN sites f ON NOT f.sub_office
    WHERE s.sub_office
)
SELECT DISTINCT ON (address_full)
       address_full, nearest_address, 2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS distance_km
FROM distances
ORDER BY address_full, distance_km, nearest_address
