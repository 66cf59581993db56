WITH edges AS (SELECT DISTINCT student_id AS x, unnest(friend_ids) AS y FROM students)
SELECT there.x, there.y, there.x = there.y AS is_self
FROM edges there JOIN edges back ON back.x = there.y AND back.y = there.x
WHERE there.x <= there.y
