SELECT level, code, count(*) AS n_rows FROM admin_units GROUP BY level, code HAVING count(*) > 1
