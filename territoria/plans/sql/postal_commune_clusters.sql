WITH RECURSIVE links AS (
  SELECT DISTINCT
    'c' || CASE WHEN length(code_commune_insee) >= 5 THEN code_commune_insee ELSE lpad(code_commune_insee, 5, '0') END AS c,
    'p' || CASE WHEN length(code_postal) >= 5 THEN code_postal ELSE lpad(code_postal, 5, '0') END AS p
  FROM postal_codes WHERE code_commune_insee IS NOT NULL AND code_postal IS NOT NULL),
edges AS (SELECT c AS a, p AS b FROM links UNION SELECT p, c FROM links),
nodes AS (
  SELECT DISTINCT 'c' || CASE WHEN length(code_commune_insee) >= 5 THEN code_commune_insee
                              ELSE lpad(code_commune_insee, 5, '0') END AS node
  FROM postal_codes WHERE code_commune_insee IS NOT NULL),
reach(node, lbl) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, r.lbl FROM reach r JOIN edges e ON e.a = r.node),
labels AS (SELECT node, min(lbl) AS cluster FROM reach WHERE node LIKE 'c%' GROUP BY node)
SELECT substr(node, 2) AS code_commune, substr(cluster, 2) AS cluster_id,
       count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM labels