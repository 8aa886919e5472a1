WITH c AS (SELECT * FROM communes WHERE type IN ('commune-actuelle', 'arrondissement-municipal'))
SELECT DISTINCT code, 'arrondissement' AS missing_level, arrondissement AS missing_code FROM c
WHERE arrondissement IS NOT NULL AND arrondissement NOT IN (SELECT code FROM admin_units WHERE level = 'arrondissement' AND code IS NOT NULL)
UNION
SELECT DISTINCT code, 'departement', departement FROM c
WHERE departement IS NOT NULL AND departement NOT IN (SELECT code FROM admin_units WHERE level = 'departement' AND code IS NOT NULL)
UNION
SELECT DISTINCT code, 'region', region FROM c
WHERE region IS NOT NULL AND region NOT IN (SELECT code FROM admin_units WHERE level = 'region' AND code IS NOT NULL)
