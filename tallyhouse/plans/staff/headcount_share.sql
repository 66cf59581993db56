SELECT sub_band, count(*) AS headcount, 100 * count(*) / sum(count(*)) OVER () AS headcount_percent
FROM employees
GROUP BY sub_band
