-- read seed ids: the result stated in DuckDB SQL over the line tables.
WITH seeds AS (
  SELECT file_name, CAST(split_part(t, ' ', 1) AS DOUBLE) AS label
  FROM (SELECT file_name, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM seed_lines)
  WHERE t <> '' AND NOT starts_with(t, '#') AND regexp_matches(split_part(t, ' ', 1), '^[+-]?[0-9]+(\.[0-9]*)?$')
)
SELECT file_name, label FROM seeds
