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
dw AS (
  SELECT CASE WHEN arm IS NULL OR arm = 'ZZZZZ' THEN commune ELSE arm END AS code_commune_insee,
         CASE WHEN iris = 'ZZZZZZZZZ' THEN concat(commune, '0000') ELSE iris END AS code_iris,
         catl, CAST(ipondl AS DECIMAL(38,18)) AS wx,
         CAST(round(CAST(ipondl AS DECIMAL(38,18)), 0) AS BIGINT) AS w,
         row_number() OVER () AS rid, *
  FROM dwellings),
dict AS (
  SELECT DISTINCT theme, cod_var, CASE WHEN length(cod_mod) >= 3 THEN cod_mod ELSE lpad(cod_mod, 3, '0') END AS code,
         libelle_a_afficher_apres_aggregation AS label
  FROM census_dictionary WHERE theme IS NOT NULL AND theme <> 'IGNORE'),
long_ AS (
  UNPIVOT (SELECT rid, code_commune_insee, code_iris, w, wx, diplm, emplm, inpam, tactm, tpm, inper, sexem, agemen8,
                  stat_conjm, achl, bain, chau, nbpi, surf, typl, stocd, hlml, cmbl, garl, voit, transm, iltm, iranm
           FROM dw)
  ON diplm, emplm, inpam, tactm, tpm, inper, sexem, agemen8, stat_conjm, achl, bain, chau, nbpi, surf, typl,
     stocd, hlml, cmbl, garl, voit, transm, iltm, iranm
  INTO NAME col VALUE val),
decoded AS (
  SELECT l.rid, l.code_commune_insee, l.code_iris, l.w, l.wx, d.theme, d.cod_var AS variable, d.label
  FROM long_ l JOIN dict d
    ON d.cod_var = upper(l.col) AND d.code = CASE WHEN length(l.val) >= 3 THEN l.val ELSE lpad(l.val, 3, '0') END),
labels AS (SELECT DISTINCT theme, cod_var AS variable, label FROM dict WHERE label IS NOT NULL),
occ_c AS (
  SELECT code_commune_insee AS area,
         coalesce(sum(w) FILTER (WHERE catl = '1'), 0) AS n_main,
         coalesce(sum(w) FILTER (WHERE catl = '2'), 0) AS n_occasional,
         coalesce(sum(w) FILTER (WHERE catl = '3'), 0) AS n_secondary,
         coalesce(sum(w) FILTER (WHERE catl = '4'), 0) AS n_vacant,
         coalesce(sum(w), 0) AS n_total
  FROM dw GROUP BY ALL),
occ_i AS (
  SELECT code_iris AS area,
         coalesce(sum(w) FILTER (WHERE catl = '1'), 0) AS n_main,
         coalesce(sum(w) FILTER (WHERE catl = '2'), 0) AS n_occasional,
         coalesce(sum(w) FILTER (WHERE catl = '3'), 0) AS n_secondary,
         coalesce(sum(w) FILTER (WHERE catl = '4'), 0) AS n_vacant,
         coalesce(sum(w), 0) AS n_total
  FROM dw GROUP BY ALL),
occ_d AS (
  SELECT h.code_departement AS area, sum(n_main) AS n_main, sum(n_occasional) AS n_occasional,
         sum(n_secondary) AS n_secondary, sum(n_vacant) AS n_vacant, sum(n_total) AS n_total
  FROM occ_c JOIN hier h ON h.code_commune = occ_c.area WHERE h.code_departement IS NOT NULL GROUP BY ALL)
SELECT 'commune' AS level, area AS area_code, n_main::BIGINT AS n_main, n_occasional::BIGINT AS n_occasional,
       n_secondary::BIGINT AS n_secondary, n_vacant::BIGINT AS n_vacant, n_total::BIGINT AS n_total FROM occ_c
UNION ALL SELECT 'iris', area, n_main, n_occasional, n_secondary, n_vacant, n_total FROM occ_i
UNION ALL SELECT 'departement', area, n_main, n_occasional, n_secondary, n_vacant, n_total FROM occ_d
