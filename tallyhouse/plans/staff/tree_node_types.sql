SELECT employee_id,
       CASE WHEN manager_id IS NULL THEN 'Root'
            WHEN EXISTS (FROM employees r WHERE r.manager_id = e.employee_id) THEN 'Inner'
            ELSE 'Leaf' END AS node_type
FROM employees e
