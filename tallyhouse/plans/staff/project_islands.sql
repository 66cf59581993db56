WITH spans AS (
    FROM (SELECT unnest(tasks, recursive := true) FROM employees) WHERE start_date <= end_date
), openings AS (
    SELECT DISTINCT start_date AS project_start
    FROM spans s
    WHERE NOT EXISTS (FROM spans o WHERE o.start_date < s.start_date AND s.start_date <= o.end_date)
), projects AS (
    SELECT project_start, max(end_date) AS project_end,
           (max(end_date) - project_start)::INTEGER AS duration_days, count(*) AS task_count
    FROM spans ASOF JOIN openings ON start_date >= project_start
    GROUP BY project_start
)
SELECT *, row_number() OVER (ORDER BY duration_days, project_start) AS length_rank FROM projects
