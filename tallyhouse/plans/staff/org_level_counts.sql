SELECT company_code,
       first(first_name || ' ' || last_name ORDER BY employee_id) FILTER (job_level = 'Founder')
           AS founder,
       count(*) FILTER (job_level = 'Lead Manager') AS lead_managers,
       count(*) FILTER (job_level = 'Senior Manager') AS senior_managers,
       count(*) FILTER (job_level = 'Manager') AS managers,
       count(*) FILTER (job_level = 'Employee') AS staff
FROM employees
WHERE company_code IS NOT NULL
GROUP BY company_code
