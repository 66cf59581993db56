SELECT employee_id, first_name, last_name, salary,
       (row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_id))::INTEGER AS pay_rank
FROM employees
QUALIFY pay_rank <= 5
