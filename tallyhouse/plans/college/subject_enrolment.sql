WITH everyone AS (SELECT nullif(count(*), 0) FROM students)
SELECT subject_id, count(*) AS entries, count(*) >= 5 AS is_large,
       count(DISTINCT student_id) AS enrolled,
       ((20000 * enrolled + (FROM everyone)) // (2 * (FROM everyone)) * 0.01)::DECIMAL(18, 2)
           AS percent_of_students
FROM subject_allotments
WHERE is_valid AND student_id IS NOT NULL AND subject_id IS NOT NULL
GROUP BY subject_id
