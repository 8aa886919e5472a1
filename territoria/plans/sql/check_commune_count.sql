WITH cur AS (
  SELECT CASE WHEN length(code) >= 5 THEN code ELSE lpad(code, 5, '0') END AS code_commune,
         nom AS nom_commune, arrondissement AS code_arrondissement, departement AS code_departement,
         region AS code_region, codes_postaux, CAST(population AS BIGINT) AS population, zone AS code_zone
  FROM (SELECT DISTINCT * FROM communes WHERE type IN ('commune-actuelle', 'arrondissement-municipal'))),
names AS (SELECT level, code, min(nom) AS nom, min(region) AS region FROM admin_units GROUP BY level, code),
named AS (
  SELECT c.*, a.nom AS nom_arrondissement, d.nom AS nom_departement, r.nom AS nom_region
  FROM cur c
  LEFT JOIN names a ON a.level = 'arrondissement' AND a.code = c.code_arrondissement
  LEFT JOIN names d ON d.level = 'departement' AND d.code = c.code_departement
  LEFT JOIN names r ON r.level = 'region' AND r.code = c.code_region),
hier AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT code_commune, nom_commune, code_arrondissement, code_departement, code_region,
           nom_arrondissement, nom_departement, nom_region, population,
           row_number() OVER (PARTITION BY code_commune ORDER BY nom_commune NULLS FIRST, code_arrondissement NULLS FIRST,
                                              code_departement NULLS FIRST, code_region NULLS FIRST, nom_arrondissement NULLS FIRST,
                                              nom_departement NULLS FIRST, nom_region NULLS FIRST, population NULLS FIRST) AS rn
    FROM named) WHERE rn = 1)
SELECT * FROM (SELECT count(DISTINCT code_commune) AS commune_count, CAST(35074 AS BIGINT) AS expected FROM hier)
WHERE commune_count <> expected
