WITH RECURSIVE offered AS (
    SELECT subject_id, remaining_seats, row_number() OVER (ORDER BY subject_id) AS slot
    FROM subjects
    WHERE remaining_seats > 0
), wishes AS (
    SELECT student_id, list_sort(list(struct_pack(preference, subject_id, slot))) AS choices
    FROM (SELECT student_id, unnest(preferences, recursive := true) FROM students)
    JOIN offered USING (subject_id)
    WHERE preference IS NOT NULL
    GROUP BY student_id
), queue AS MATERIALIZED (
    SELECT student_id, choices, nullif(gpa, 'NaN') AS grade,
           row_number() OVER (ORDER BY nullif(gpa, 'NaN') DESC NULLS LAST, student_id) AS turn
    FROM students LEFT JOIN wishes USING (student_id)
), walk(turn, pick, free) AS (
    SELECT 0::BIGINT, NULL::STRUCT(preference INTEGER, subject_id VARCHAR, slot BIGINT),
           (SELECT list(remaining_seats ORDER BY slot) FROM offered)
    UNION ALL
    SELECT turn, pick, list_transform(free, lambda n, i: if(i = pick.slot, n - 1, n))
    FROM (
        SELECT q.turn, w.free, list_filter(q.choices, lambda c: w.free[c.slot] > 0)[1] AS pick
        FROM walk w JOIN queue q ON q.turn = w.turn + 1
    )
)
SELECT student_id, pick.subject_id, pick.preference FROM queue JOIN walk USING (turn)
