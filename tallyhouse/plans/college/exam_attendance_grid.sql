WITH grid AS (
    SELECT student_id, student_name, exams,
           unnest((SELECT list_distinct(list(subject_name)) FROM subjects)) AS subject_name
    FROM students
)
SELECT student_id, student_name, subject_name,
       coalesce(len([exam FOR exam IN exams IF exam = subject_name]), 0) AS attended_exams
FROM grid
