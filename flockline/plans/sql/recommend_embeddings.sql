-- recommend embeddings: the result stated in DuckDB SQL over the line tables.
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
s AS (SELECT v FROM v WHERE vec_id IN (9, 10) AND v IS NOT NULL AND list_count(v) = len(v)),
pos AS (SELECT i, avg(v[i]) AS m FROM s, range(1, 1 + (SELECT coalesce(max(len(v)), 0) FROM s)) r(i)
        WHERE i <= len(v) GROUP BY i),
c AS (SELECT list(m ORDER BY i) AS c FROM pos)
SELECT vec_id,
  CASE WHEN v IS NULL OR list_count(v) < len(v) OR len(v) <> len(c) THEN NULL
       WHEN sqrt(list_sum(list_transform(v, lambda x: x * x))) * sqrt(list_sum(list_transform(c, lambda x: x * x))) = 0 THEN NULL
       ELSE list_sum(list_transform(list_zip(v, c), lambda p: p[1] * p[2]))
            / (sqrt(list_sum(list_transform(v, lambda x: x * x))) * sqrt(list_sum(list_transform(c, lambda x: x * x)))) END AS cosine
FROM v, c WHERE vec_id NOT IN (9, 10) AND (SELECT count(*) FROM s) > 0
