WITH counted AS (
    SELECT *, count(insured_prior) OVER (PARTITION BY insured_prior) AS with_value,
           count(*) OVER (PARTITION BY lat_n, long_w) AS at_place
    FROM addresses
)
SELECT count(*) AS address_count, sum(insured_now) AS insured_total
FROM counted
WHERE with_value > 1 AND at_place = 1 AND lat_n IS NOT NULL AND long_w IS NOT NULL
