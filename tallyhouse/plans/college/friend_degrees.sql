WITH edges AS (
    SELECT student_id, unnest(list_distinct(friend_ids)) AS friend_id FROM students
), ends AS (
    SELECT student_id, false AS named FROM edges UNION ALL SELECT friend_id, true FROM edges
)
SELECT student_id, count(*) FILTER (named) AS followers, count(*) AS degree,
       row_number() OVER (ORDER BY count(*) DESC, student_id) = 1 AS is_top
FROM ends
GROUP BY student_id
