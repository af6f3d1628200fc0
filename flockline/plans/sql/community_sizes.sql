-- community sizes: the result stated in DuckDB SQL over the line tables.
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
incidence AS MATERIALIZED (
  SELECT receiver, sender, count(*) AS votes FROM (
    SELECT dst AS receiver, src AS sender FROM edges UNION ALL SELECT src, dst FROM edges)
  GROUP BY receiver, sender),
l0 AS MATERIALIZED (SELECT id, id AS label FROM vertices),
l1 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l0 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
l2 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l1 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
l3 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l2 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
l4 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l3 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
l5 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l4 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
l6 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l5 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
l7 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l6 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
l8 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l7 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
l9 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l8 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
l10 AS MATERIALIZED (
  SELECT receiver AS id, arg_min(label, (-n, label)) AS label FROM (
    SELECT i.receiver, l.label, sum(i.votes) AS n
    FROM incidence i JOIN l9 l ON l.id = i.sender GROUP BY i.receiver, l.label)
  GROUP BY receiver),
d AS (SELECT DISTINCT src, dst FROM edges),
inside AS (SELECT a.label AS community, count(*) AS n FROM d
  JOIN l10 a ON a.id = d.src JOIN l10 b ON b.id = d.dst WHERE a.label = b.label GROUP BY a.label)
SELECT m.community, m.members, coalesce(inside.n, 0) AS internal_edges
FROM (SELECT label AS community, count(*) AS members FROM l10 GROUP BY label) m
LEFT JOIN inside USING (community)
