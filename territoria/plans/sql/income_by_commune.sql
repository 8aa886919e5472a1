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
    FROM named) WHERE rn = 1),
inc AS (
  SELECT CASE WHEN length(codgeo) >= 5 THEN codgeo ELSE lpad(codgeo, 5, '0') END AS code_commune,
  CASE WHEN nbmenfisc21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(nbmenfisc21, ',', '.') AS DECIMAL(20,6)) END AS nbmenfisc21,
  CASE WHEN nbpersmenfisc21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(nbpersmenfisc21, ',', '.') AS DECIMAL(20,6)) END AS nbpersmenfisc21,
  CASE WHEN med21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(med21, ',', '.') AS DECIMAL(20,6)) END AS med21,
  CASE WHEN pimp21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(pimp21, ',', '.') AS DECIMAL(20,6)) END AS pimp21,
  CASE WHEN tp6021 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(tp6021, ',', '.') AS DECIMAL(20,6)) END AS tp6021,
  CASE WHEN tp60age121 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(tp60age121, ',', '.') AS DECIMAL(20,6)) END AS tp60age121,
  CASE WHEN tp60age221 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(tp60age221, ',', '.') AS DECIMAL(20,6)) END AS tp60age221,
  CASE WHEN tp60age321 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(tp60age321, ',', '.') AS DECIMAL(20,6)) END AS tp60age321,
  CASE WHEN tp60age421 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(tp60age421, ',', '.') AS DECIMAL(20,6)) END AS tp60age421,
  CASE WHEN tp60age521 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(tp60age521, ',', '.') AS DECIMAL(20,6)) END AS tp60age521,
  CASE WHEN tp60age621 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(tp60age621, ',', '.') AS DECIMAL(20,6)) END AS tp60age621,
  CASE WHEN tp60tol121 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(tp60tol121, ',', '.') AS DECIMAL(20,6)) END AS tp60tol121,
  CASE WHEN tp60tol221 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(tp60tol221, ',', '.') AS DECIMAL(20,6)) END AS tp60tol221,
  CASE WHEN pact21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(pact21, ',', '.') AS DECIMAL(20,6)) END AS pact21,
  CASE WHEN ptsa21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(ptsa21, ',', '.') AS DECIMAL(20,6)) END AS ptsa21,
  CASE WHEN pcho21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(pcho21, ',', '.') AS DECIMAL(20,6)) END AS pcho21,
  CASE WHEN pben21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(pben21, ',', '.') AS DECIMAL(20,6)) END AS pben21,
  CASE WHEN ppen21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(ppen21, ',', '.') AS DECIMAL(20,6)) END AS ppen21,
  CASE WHEN ppat21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(ppat21, ',', '.') AS DECIMAL(20,6)) END AS ppat21,
  CASE WHEN ppsoc21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(ppsoc21, ',', '.') AS DECIMAL(20,6)) END AS ppsoc21,
  CASE WHEN ppfam21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(ppfam21, ',', '.') AS DECIMAL(20,6)) END AS ppfam21,
  CASE WHEN ppmini21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(ppmini21, ',', '.') AS DECIMAL(20,6)) END AS ppmini21,
  CASE WHEN pplogt21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(pplogt21, ',', '.') AS DECIMAL(20,6)) END AS pplogt21,
  CASE WHEN pimpot21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(pimpot21, ',', '.') AS DECIMAL(20,6)) END AS pimpot21,
  CASE WHEN d121 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(d121, ',', '.') AS DECIMAL(20,6)) END AS d121,
  CASE WHEN d921 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(d921, ',', '.') AS DECIMAL(20,6)) END AS d921,
  CASE WHEN rd21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(rd21, ',', '.') AS DECIMAL(20,6)) END AS rd21,
  FROM income_communes)
SELECT inc.*, h.nom_commune, h.code_arrondissement, h.code_departement, h.code_region, h.nom_arrondissement,
       h.nom_departement, h.nom_region
FROM inc JOIN hier h ON h.code_commune = inc.code_commune
