WITH dw AS (
  SELECT CASE WHEN arm IS NULL OR arm = 'ZZZZZ' THEN commune ELSE arm END AS code_commune_insee,
         CASE WHEN iris = 'ZZZZZZZZZ' THEN concat(commune, '0000') ELSE iris END AS code_iris,
         catl, CAST(ipondl AS DECIMAL(38,18)) AS wx,
         CAST(round(CAST(ipondl AS DECIMAL(38,18)), 0) AS BIGINT) AS w,
         row_number() OVER () AS rid, *
  FROM dwellings),
occ_i AS (
  SELECT code_iris AS area,
         coalesce(sum(w) FILTER (WHERE catl = '1'), 0) AS n_main,
         coalesce(sum(w) FILTER (WHERE catl = '2'), 0) AS n_occasional,
         coalesce(sum(w) FILTER (WHERE catl = '3'), 0) AS n_secondary,
         coalesce(sum(w) FILTER (WHERE catl = '4'), 0) AS n_vacant,
         coalesce(sum(w), 0) AS n_total
  FROM dw GROUP BY ALL),
rings AS (
  SELECT code, j AS ring_no, geometry.parts[p][j] AS r
  FROM boundaries, range(1, len(geometry.parts) + 1) t1(p), range(1, len(geometry.parts[p]) + 1) t2(j)
  WHERE layer = 'iris'),
areas AS (
  SELECT code, sum(CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * abs(list_sum(list_transform(range(1, len(r)), lambda i: (r[i].x - r[1].x) * (r[i + 1].y - r[1].y) - (r[i + 1].x - r[1].x) * (r[i].y - r[1].y))) / 2)) / 1e6 AS area_km2
  FROM rings GROUP BY code)
SELECT o.area AS code_iris, o.n_total::BIGINT AS n_total, a.area_km2, o.n_total / a.area_km2 AS dwellings_per_km2
FROM occ_i o JOIN areas a ON a.code = o.area WHERE a.area_km2 > 0