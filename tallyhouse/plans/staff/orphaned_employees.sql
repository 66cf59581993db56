SELECT e.employee_id, e.manager_id, e.salary
FROM employees e ANTI JOIN employees m ON m.employee_id = e.manager_id
WHERE e.salary < 30000 AND e.manager_id IS NOT NULL
