SELECT student_id, subject_id, preference, count(*) AS copies,
       CASE WHEN subject_id IS NULL OR preference IS NULL THEN 'null_key'
            WHEN subject_id IN (SELECT subject_id FROM subjects) THEN 'loaded'
            ELSE 'unknown_subject' END AS outcome
FROM (SELECT student_id, unnest(preferences, recursive := true) FROM students)
GROUP BY student_id, subject_id, preference
