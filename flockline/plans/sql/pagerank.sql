-- pagerank: the result stated in DuckDB SQL over the line tables.
WITH follows_split AS (
  SELECT file_name, line_no, value, landed_at,
         string_split(regexp_replace(regexp_replace(value, '\r$', ''), ' +$', ''), ' ') AS f
  FROM follow_lines
), follows_fields AS (
  SELECT *, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b FROM follows_split
), follows_checked AS (
  SELECT *, CASE WHEN len(f) < 2 THEN 'too_few_fields'
                 WHEN NOT (regexp_matches(a, '^[+-]?[0-9]+$') AND regexp_matches(b, '^[+-]?[0-9]+$')
                           AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL)
                 THEN 'bad_id' END AS reason
  FROM follows_fields
), edges AS (
  SELECT CAST(a AS BIGINT) AS src, CAST(b AS BIGINT) AS dst, file_name, landed_at
  FROM follows_checked WHERE reason IS NULL
),
vertices AS MATERIALIZED (SELECT DISTINCT id FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges)),
outdeg AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
shares AS MATERIALIZED (SELECT e.src, e.dst, count(*)::DOUBLE / o.n AS share
  FROM edges e JOIN outdeg o USING (src) GROUP BY e.src, e.dst, o.n),
r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE AS rank FROM vertices),
r1 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r0 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r2 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r1 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r3 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r2 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r4 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r3 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r5 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r4 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r6 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r5 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r7 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r6 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r8 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r7 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r9 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r8 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r10 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r9 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r11 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r10 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r12 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r11 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r13 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r12 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r14 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r13 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r15 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r14 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r16 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r15 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r17 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r16 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r18 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r17 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r19 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r18 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r20 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r19 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r21 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r20 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r22 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r21 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r23 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r22 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r24 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r23 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r25 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r24 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r26 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r25 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r27 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r26 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r28 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r27 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r29 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r28 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r30 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r29 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r31 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r30 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r32 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r31 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r33 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r32 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r34 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r33 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r35 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r34 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r36 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r35 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r37 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r36 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r38 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r37 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r39 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r38 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r40 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r39 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r41 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r40 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r42 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r41 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r43 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r42 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r44 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r43 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r45 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r44 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r46 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r45 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r47 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r46 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r48 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r47 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r49 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r48 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
r50 AS MATERIALIZED (
  SELECT v.id, 0.01::DOUBLE + 0.99::DOUBLE * coalesce(s.s, 0.0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT w.dst, sum(r.rank * w.share) AS s FROM shares w JOIN r49 r ON r.id = w.src GROUP BY w.dst
  ) s ON s.dst = v.id),
pagerank AS (SELECT id, rank * (SELECT count(*) FROM r50) / (SELECT sum(rank) FROM r50) AS rank FROM r50)
SELECT id, rank FROM pagerank
