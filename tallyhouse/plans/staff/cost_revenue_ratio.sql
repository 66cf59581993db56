SELECT business_unit, entry.cost_month,
       sum(entry.cost) AS total_cost, sum(entry.revenue) AS total_revenue,
       total_cost::DOUBLE / nullif(total_revenue, 0)::DOUBLE AS cost_revenue_ratio
FROM (SELECT business_unit, unnest(monthly_costs) AS entry FROM employees)
GROUP BY 1, 2
