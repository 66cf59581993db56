SELECT min(lat_n) AS min_lat, max(lat_n) AS max_lat,
       min(long_w) AS min_long, max(long_w) AS max_long,
       (max_lat - min_lat + max_long - min_long)::DECIMAL(12, 4) AS distance
FROM addresses
