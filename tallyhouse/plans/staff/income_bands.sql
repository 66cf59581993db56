SELECT unnest(['Low Salary', 'Average Salary', 'High Salary']) AS band,
       unnest([
           count(*) FILTER (salary < 20000),
           count(*) FILTER (salary BETWEEN 20000 AND 50000),
           count(*) FILTER (salary > 50000)
       ]) AS headcount
FROM employees
