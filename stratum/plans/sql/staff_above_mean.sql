-- Staff paid strictly above the mean salary, highest first.
SELECT id, name, department, salary, upper(name) AS name_upper
FROM staff WHERE salary > (SELECT avg(salary) FROM staff)
ORDER BY salary DESC, id ASC
