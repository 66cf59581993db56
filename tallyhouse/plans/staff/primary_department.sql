SELECT DISTINCT employee_id, department
FROM (SELECT employee_id, unnest(departments, recursive := true) FROM employees)
WHERE department IS NOT NULL
QUALIFY primary_flag IN ('Y', 'y') OR count(*) OVER (PARTITION BY employee_id) = 1
