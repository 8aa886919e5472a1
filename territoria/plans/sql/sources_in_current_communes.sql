WITH used AS (
  SELECT 'property_mutations' AS table_name, code_commune AS c FROM property_mutations
  UNION ALL SELECT 'dwellings', commune FROM dwellings
  UNION ALL SELECT 'dwellings_2015', commune FROM dwellings_2015
  UNION ALL SELECT 'income_communes', codgeo FROM income_communes
  UNION ALL SELECT 'postal_codes', code_commune_insee FROM postal_codes
  UNION ALL SELECT 'scot_members', insee_commune FROM scot_members),
counted AS (
  SELECT table_name, CASE WHEN length(c) >= 5 THEN c ELSE lpad(c, 5, '0') END AS source_code, count(*) AS n_rows
  FROM used GROUP BY ALL),
codes AS (
  SELECT CASE WHEN length(code) >= 5 THEN code ELSE lpad(code, 5, '0') END AS code, type,
         CASE WHEN length(chef_lieu) >= 5 THEN chef_lieu ELSE lpad(chef_lieu, 5, '0') END AS chef_lieu
  FROM communes),
current AS (SELECT DISTINCT code FROM codes WHERE type IN ('commune-actuelle', 'arrondissement-municipal')),
found AS (
  SELECT table_name, source_code, n_rows, source_code IN (SELECT code FROM current) AS is_current,
         (SELECT min(k.chef_lieu) FROM codes k
          WHERE k.code = source_code AND k.chef_lieu IN (SELECT code FROM current)) AS successor
  FROM counted)
SELECT table_name, source_code, CASE WHEN is_current THEN source_code ELSE successor END AS code_commune,
       CASE WHEN is_current THEN 'current' WHEN successor IS NOT NULL THEN 'former' ELSE 'unknown' END AS status, n_rows
FROM found
