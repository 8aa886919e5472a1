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
pairs AS (
  SELECT CASE WHEN length(code_postal) >= 5 THEN code_postal ELSE lpad(code_postal, 5, '0') END AS code_postal,
         CASE WHEN length(code_commune_insee) >= 5 THEN code_commune_insee ELSE lpad(code_commune_insee, 5, '0') END AS code_commune
  FROM postal_codes),
pos AS (
  SELECT code_commune, avg(lat) AS lat, avg(lon) AS lon FROM (
    SELECT DISTINCT CASE WHEN length(code_commune_insee) >= 5 THEN code_commune_insee ELSE lpad(code_commune_insee, 5, '0') END AS code_commune,
           TRY_CAST(split_part(_geopoint, ',', 1) AS DOUBLE) AS lat, TRY_CAST(split_part(_geopoint, ',', 2) AS DOUBLE) AS lon
    FROM postal_codes) WHERE lat IS NOT NULL AND lon IS NOT NULL AND code_commune IN (SELECT code_commune FROM hier)
  GROUP BY code_commune),
rows_p AS (SELECT p.code_postal, p.code_commune, q.lat, q.lon FROM pairs p JOIN pos q ON q.code_commune = p.code_commune),
centre AS (SELECT code_postal, avg(lat) AS clat, avg(lon) AS clon FROM rows_p GROUP BY code_postal),
cands AS (
  SELECT DISTINCT r.code_postal, r.code_commune, r.lat, r.lon, h.population, h.nom_commune, h.code_departement
  FROM rows_p r JOIN hier h ON h.code_commune = r.code_commune),
best AS (
  SELECT * FROM (
    SELECT c.*, ce.clat, ce.clon, row_number() OVER (
      PARTITION BY c.code_postal
      ORDER BY round(sqrt((c.lat - ce.clat) ^ 2 + (c.lon - ce.clon) ^ 2), 9), c.population DESC NULLS LAST, c.code_commune) AS rn
    FROM cands c JOIN centre ce ON ce.code_postal = c.code_postal) WHERE rn = 1),
central AS (
  SELECT k.code_postal, b.code_commune AS code_commune_centrale, b.nom_commune AS nom_commune_centrale,
         b.code_departement, b.clat AS latitude_centrale_code_postal, b.clon AS longitude_centrale_code_postal,
         d.nom AS nom_departement, d.region AS code_region, r.nom AS nom_region
  FROM (SELECT DISTINCT code_postal FROM pairs) k
  LEFT JOIN best b ON b.code_postal = k.code_postal
  LEFT JOIN names d ON d.level = 'departement' AND d.code = b.code_departement
  LEFT JOIN names r ON r.level = 'region' AND r.code = d.region)
SELECT * FROM central
