WITH children AS (
    SELECT regexp_replace(org_path, '[^/]+/$', '') AS parent
    FROM employees
    WHERE regexp_matches(org_path, '[^/]+/$')
), counted AS (
    SELECT employee_id, first_name, last_name, count(parent) AS direct_reports
    FROM employees LEFT JOIN children ON parent = org_path
    GROUP BY ALL
)
SELECT employee_id, first_name || ' ' || last_name AS manager_name, direct_reports,
       (sum(direct_reports) OVER (PARTITION BY first_name, last_name))::BIGINT AS name_reports,
       name_reports > 4 AS is_wide
FROM counted
