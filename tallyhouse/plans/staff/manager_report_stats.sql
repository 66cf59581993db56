SELECT m.employee_id, m.first_name || ' ' || m.last_name AS manager_name,
       count(*) AS reports_count, round(avg(r.age))::INTEGER AS average_age,
       count(*) >= 5 AS has_five
FROM employees m JOIN employees r ON r.manager_id = m.employee_id
GROUP BY 1, 2
