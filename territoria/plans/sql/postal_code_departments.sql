WITH codes AS (
  SELECT DISTINCT CASE WHEN length(code_postal) >= 5 THEN code_postal ELSE lpad(code_postal, 5, '0') END AS cp
  FROM postal_codes),
deps AS (
  SELECT cp, CASE WHEN substr(cp, 1, 3) IN ('200', '201') THEN '2A'
                  WHEN substr(cp, 1, 2) = '20' THEN '2B'
                  WHEN cp = '97133' THEN '977' WHEN cp = '97150' THEN '978' WHEN cp = '98799' THEN '989'
                  WHEN substr(cp, 1, 2) IN ('97', '98') THEN substr(cp, 1, 3)
                  ELSE substr(cp, 1, 2) END AS dep
  FROM codes),
names AS (SELECT level, code, min(nom) AS nom, min(region) AS region FROM admin_units GROUP BY level, code)
SELECT cp AS code_postal, dep AS code_departement, d.nom AS nom_departement, d.region AS code_region, r.nom AS nom_region
FROM deps
LEFT JOIN names d ON d.level = 'departement' AND d.code = dep
LEFT JOIN names r ON r.level = 'region' AND r.code = d.region
