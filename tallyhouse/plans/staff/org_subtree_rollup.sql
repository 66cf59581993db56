WITH RECURSIVE links AS (
    SELECT e.employee_id, m.employee_id AS manager_id
    FROM employees e LEFT JOIN employees m ON m.employee_id = e.manager_id
), reach(member, above) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT member, manager_id FROM reach JOIN links ON employee_id = above
    WHERE manager_id IS NOT NULL
), upward AS (
    SELECT member AS employee_id, count(*) - 1 AS depth,
           max(above) FILTER (manager_id IS NULL) AS root_id
    FROM reach JOIN links ON links.employee_id = above
    GROUP BY member
), downward AS (
    SELECT above AS employee_id, count(*) - 1 AS team_size,
           coalesce(sum(salary) FILTER (member <> above), 0) AS team_salary
    FROM reach JOIN employees ON employees.employee_id = member
    GROUP BY above
)
SELECT employee_id, depth, root_id, team_size, team_salary
FROM upward JOIN downward USING (employee_id)
