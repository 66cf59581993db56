SELECT employee_id, first_name, last_name, bonus FROM employees WHERE coalesce(bonus < 1000, true)
