SELECT code, count(*) AS n_rows FROM communes WHERE type = 'commune-actuelle' GROUP BY code HAVING count(*) > 1
