WITH members AS (
    SELECT DISTINCT entry.department, employee_id, first_name, last_name, salary
    FROM (SELECT *, unnest(departments) AS entry FROM employees)
    WHERE entry.department IS NOT NULL AND salary IS NOT NULL
)
SELECT *, (dense_rank() OVER (PARTITION BY department ORDER BY salary DESC))::INTEGER AS salary_rank
FROM members
QUALIFY salary_rank <= 3
