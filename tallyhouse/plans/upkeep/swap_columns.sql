SELECT address_id, city, a.long_w AS lat_n, a.lat_n AS long_w FROM addresses a
