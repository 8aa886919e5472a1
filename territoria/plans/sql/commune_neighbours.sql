WITH rings AS (
  SELECT code, geometry.parts[p][j] AS r
  FROM boundaries, range(1, len(geometry.parts) + 1) t1(p), range(1, len(geometry.parts[p]) + 1) t2(j)
  WHERE layer = 'commune'),
edges AS (
  SELECT code, r[i] AS a, r[i + 1] AS b FROM rings, range(1, len(r)) t(i)
  WHERE r[i].x <> r[i + 1].x OR r[i].y <> r[i + 1].y),
canon AS (
  SELECT DISTINCT code,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y < b.y) THEN a ELSE b END AS p,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y < b.y) THEN b ELSE a END AS q
  FROM edges)
SELECT e1.code AS code_a, e2.code AS code_b,
       sum(sqrt((e1.q.x - e1.p.x) ^ 2 + (e1.q.y - e1.p.y) ^ 2)) AS shared_length
FROM canon e1 JOIN canon e2 ON e1.p = e2.p AND e1.q = e2.q AND e1.code < e2.code
GROUP BY e1.code, e2.code
HAVING sum(sqrt((e1.q.x - e1.p.x) ^ 2 + (e1.q.y - e1.p.y) ^ 2)) > 0