-- account vertices: the result stated in DuckDB SQL over the line tables.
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
)
SELECT DISTINCT id FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges)
