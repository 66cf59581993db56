WITH held AS (
    SELECT student_id, list_distinct(list(subject_id)) AS valid_subjects
    FROM subject_allotments
    WHERE is_valid
    GROUP BY student_id
), requests AS (
    SELECT *, lag(subject_id) OVER (PARTITION BY student_id ORDER BY seq) AS previous
    FROM (SELECT DISTINCT seq, student_id, subject_id FROM subject_requests)
    WHERE student_id IS NOT NULL AND subject_id IS NOT NULL
), decided AS (
    SELECT seq, student_id, subject_id,
           CASE WHEN valid_subjects = [] THEN false
                WHEN previous IS NOT NULL THEN subject_id <> previous
                ELSE valid_subjects IS DISTINCT FROM [subject_id] END AS is_change
    FROM requests LEFT JOIN held USING (student_id)
)
SELECT student_id, subject_id,
       if(is_valid AND student_id IN (SELECT student_id FROM decided WHERE is_change),
          false, is_valid) AS is_valid,
       NULL::BIGINT AS seq
FROM subject_allotments
UNION ALL
SELECT student_id, subject_id, seq = max(seq) OVER (PARTITION BY student_id), seq
FROM decided
WHERE is_change
