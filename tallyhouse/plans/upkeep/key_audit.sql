WITH keyed AS (
    SELECT 'order_lines' AS table_name, order_id::VARCHAR AS key_1, product_id::VARCHAR AS key_2,
           order_id IN (SELECT order_id FROM order_headers) AS known_1,
           product_id IN (SELECT product_id FROM products) AS known_2
    FROM order_lines
    UNION ALL
    SELECT 'subject_allotments', student_id, subject_id,
           student_id IN (SELECT student_id FROM students),
           subject_id IN (SELECT subject_id FROM subjects)
    FROM subject_allotments
)
SELECT table_name, 'null_key' AS problem, key_1, key_2, count(*) AS n
FROM keyed WHERE key_1 IS NULL OR key_2 IS NULL GROUP BY ALL
UNION ALL
SELECT table_name, 'duplicate_key', key_1, key_2, count(*)
FROM keyed WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, 'orphan_1', key_1, NULL, count(*)
FROM keyed WHERE key_1 IS NOT NULL AND NOT known_1 GROUP BY ALL
UNION ALL
SELECT table_name, 'orphan_2', NULL, key_2, count(*)
FROM keyed WHERE key_2 IS NOT NULL AND NOT known_2 GROUP BY ALL
