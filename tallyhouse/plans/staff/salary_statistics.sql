WITH paid AS (
    SELECT salary, count(*) OVER (PARTITION BY salary) AS earners,
           sign(salary) * ('0' || replace(trunc(abs(salary))::BIGINT::VARCHAR, '0', ''))::BIGINT
               AS mistyped
    FROM employees
    WHERE salary IS NOT NULL
), totals AS (
    SELECT max(salary) FILTER (salary < (SELECT max(salary) FROM paid)) AS second_highest,
           max(salary) FILTER (earners = 1) AS largest_single,
           (100 * sum(salary - mistyped))::HUGEINT AS cents, nullif(100 * count(*), 0) AS divisor
    FROM paid
)
SELECT second_highest, largest_single,
       (cents // divisor + (cents % divisor > 0)::INTEGER)::BIGINT AS dropped_zero_error
FROM totals
