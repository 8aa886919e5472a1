SELECT CASE WHEN length(p.code_postal) >= 5 THEN p.code_postal ELSE lpad(p.code_postal, 5, '0') END AS code_postal,
       count(DISTINCT c.departement) AS n_departements, count(DISTINCT c.region) AS n_regions
FROM postal_codes p JOIN communes c ON c.type = 'commune-actuelle' AND c.code = p.code_commune_insee
GROUP BY 1 HAVING count(DISTINCT c.departement) > 1 OR count(DISTINCT c.region) > 1
