SELECT reg, count(*) AS n_rows, sum(CAST(met AS BIGINT)) AS total_met, sum(CAST(xmet AS BIGINT)) AS total_xmet,
       CASE WHEN sum(CAST(met AS BIGINT)) <> 0 THEN sum(CAST(xmet AS BIGINT)) / sum(CAST(met AS BIGINT)) END AS difficult_share
FROM hiring_needs WHERE regexp_full_match(met, '[0-9]+') AND regexp_full_match(xmet, '[0-9]+') GROUP BY reg
