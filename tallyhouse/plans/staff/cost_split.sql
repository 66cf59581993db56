WITH totals AS (
    SELECT job_family, nullif(sum(entry.cost), 0) AS whole,
           coalesce(sum(entry.cost) FILTER (work_country = 'India'), 0) AS india_cost,
           coalesce(sum(entry.cost) FILTER (work_country = 'International'), 0)
               AS international_cost
    FROM (SELECT *, unnest(monthly_costs) AS entry FROM employees)
    GROUP BY job_family
)
SELECT job_family, india_cost, international_cost,
       (100 * india_cost)::DOUBLE / whole::DOUBLE AS india_percent,
       (100 * international_cost)::DOUBLE / whole::DOUBLE AS international_percent
FROM totals
