SELECT DISTINCT s.student_id, s.student_name, s.offer_salary,
       s.friend_id, f.offer_salary AS friend_salary
FROM (SELECT *, unnest(friend_ids) AS friend_id FROM students) s
JOIN students f ON f.student_id = s.friend_id AND f.offer_salary > s.offer_salary
