SELECT code_postal, count(*) AS n_rows FROM (
  SELECT DISTINCT CASE WHEN length(code_postal) >= 5 THEN code_postal ELSE lpad(code_postal, 5, '0') END AS code_postal
  FROM postal_codes) GROUP BY code_postal HAVING count(*) > 1
