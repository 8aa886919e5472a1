WITH dw AS (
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
present AS (SELECT DISTINCT code_commune_insee AS area, theme, variable FROM decoded WHERE code_commune_insee IS NOT NULL),
sums AS (SELECT code_commune_insee AS area, theme, variable, label, sum(w) AS s FROM decoded GROUP BY ALL)
SELECT p.area AS code_commune_insee, p.theme, p.variable, lb.label, coalesce(s.s, 0)::BIGINT AS weight
FROM present p JOIN labels lb ON lb.theme = p.theme AND lb.variable = p.variable
LEFT JOIN sums s ON s.area = p.area AND s.theme = p.theme AND s.variable = p.variable AND s.label = lb.label
