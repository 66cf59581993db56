SELECT product_id,
       coalesce(low_fats IN ('Y', 'y') AND recyclable IN ('Y', 'y'), false) AS low_fat_recyclable,
       coalesce(list_bool_or([
           regexp_full_match(code, '[Dd][Ii][Aa][Bb]1[0-9]*')
           FOR code IN string_split(diet_codes, ' ')
       ]), false) AS has_diet_code,
       coalesce(product_id > 0 AND product_id % 2 = 1 AND description <> 'boring', false)
           AS odd_not_boring,
       if(side_x < side_y::BIGINT + side_z AND side_y < side_x::BIGINT + side_z
           AND side_z < side_x::BIGINT + side_y, 'Yes', 'No') AS triangle
FROM products
