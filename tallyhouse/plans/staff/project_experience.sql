WITH teams AS (
    SELECT DISTINCT task.project_code, employee_id, experience_years
    FROM (SELECT *, unnest(tasks) AS task FROM employees)
    WHERE task.project_code IS NOT NULL
), totals AS (
    SELECT project_code, count(*) AS members,
           sum(experience_years)::BIGINT AS total, count(experience_years) AS n
    FROM teams
    GROUP BY ALL
)
SELECT project_code, members,
       (sign(total) * ((200 * abs(total) + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(12, 2)
           AS average_years
FROM totals
