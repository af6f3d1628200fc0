-- merge posts latest: the result stated in DuckDB SQL over the line tables.
WITH posts_parsed AS (
  SELECT file_name, line_no, value, landed_at, f,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_text
  FROM (SELECT *, string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\t+$', ''), chr(9)) AS f
        FROM post_lines)
), posts_checked AS (
  SELECT *, CASE WHEN len(f) < 2 THEN 'too_few_fields'
                 WHEN NOT regexp_matches(id_text, '^[+-]?[0-9]+(\.[0-9]*)?$') THEN 'bad_id' END AS reason
  FROM posts_parsed
), posts AS (
  SELECT CAST(id_text AS DOUBLE) AS label, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content, file_name, line_no, landed_at
  FROM posts_checked WHERE reason IS NULL
)
SELECT label, arg_max(content, (landed_at IS NOT NULL, landed_at, file_name, line_no)) AS content,
       arg_max(file_name, (landed_at IS NOT NULL, landed_at, file_name, line_no)) AS file_name,
       arg_max(landed_at, (landed_at IS NOT NULL, landed_at, file_name, line_no)) AS landed_at
FROM posts GROUP BY label
