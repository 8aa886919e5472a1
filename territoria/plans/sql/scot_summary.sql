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
m AS (
  SELECT s.id_scot, s.siren_epci, s.scot, h.population, h.code_departement, h.code_region, h.nom_region
  FROM (SELECT id_scot, siren_epci, scot, CASE WHEN length(insee_commune) >= 5 THEN insee_commune ELSE lpad(insee_commune, 5, '0') END AS code_commune
        FROM scot_members) s
  LEFT JOIN hier h ON h.code_commune = s.code_commune
  WHERE s.code_commune IS NOT NULL),
dom AS (
  SELECT id_scot, code_departement FROM (
    SELECT id_scot, code_departement, row_number() OVER (PARTITION BY id_scot ORDER BY sum(population) DESC NULLS LAST, code_departement) AS rn
    FROM m WHERE code_departement IS NOT NULL GROUP BY id_scot, code_departement) WHERE rn = 1),
g AS (
  SELECT id_scot, siren_epci, scot, min(code_region) AS code_region, min(nom_region) AS nom_region,
         count(DISTINCT code_departement) AS n_dep, min(code_departement) AS only_dep, sum(population) AS population,
         count(*) AS number_of_communes
  FROM m GROUP BY ALL)
SELECT g.id_scot AS scot_code, g.siren_epci AS siren, g.scot AS scot_name, g.code_region, g.nom_region,
       CASE WHEN g.n_dep = 1 THEN g.only_dep ELSE dom.code_departement END AS code_departement,
       nm.nom AS main_departement, g.n_dep > 1 AS multi_dpt, g.population, g.number_of_communes
FROM g LEFT JOIN dom ON dom.id_scot = g.id_scot
LEFT JOIN names nm ON nm.level = 'departement' AND nm.code = CASE WHEN g.n_dep = 1 THEN g.only_dep ELSE dom.code_departement END
