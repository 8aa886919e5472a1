SELECT DISTINCT
  CASE WHEN length(code_postal) >= 5 THEN code_postal ELSE lpad(code_postal, 5, '0') END AS code_postal,
  CASE WHEN length(code_commune_insee) >= 5 THEN code_commune_insee ELSE lpad(code_commune_insee, 5, '0') END AS code_commune
FROM postal_codes
