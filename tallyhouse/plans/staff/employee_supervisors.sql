WITH placed AS (
    SELECT *, CASE WHEN regexp_matches(org_path, '[^/]+/$')
                   THEN regexp_replace(org_path, '[^/]+/$', '') END AS parent
    FROM employees
)
SELECT e.employee_id, e.first_name, e.last_name, s.employee_id AS supervisor_id,
       s.first_name AS supervisor_first_name, s.last_name AS supervisor_last_name,
       coalesce(regexp_matches(e.first_name, '[aA]'), false) AS name_has_a
FROM placed e LEFT JOIN employees s ON s.org_path = e.parent
