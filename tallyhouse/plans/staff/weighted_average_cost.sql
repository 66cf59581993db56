SELECT business_unit, sum(entry.weight) AS total_weight,
       sum(entry.cost::DECIMAL(20, 2) * entry.weight)::DOUBLE / nullif(total_weight, 0)::DOUBLE
           AS weighted_cost
FROM (SELECT business_unit, unnest(monthly_costs) AS entry FROM employees)
WHERE entry.cost IS NOT NULL AND entry.weight IS NOT NULL
GROUP BY business_unit
