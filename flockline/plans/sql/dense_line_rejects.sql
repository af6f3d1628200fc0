-- dense line rejects: the result stated in DuckDB SQL over the line tables.
WITH dense_split AS (
  SELECT file_name, line_no, value, string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS f FROM dense_count_lines
), dense_num AS (
  SELECT *, len(f) AS width,
         coalesce(list_bool_and(list_transform(f, lambda x: regexp_matches(x, '^[+-]?[0-9]+(\.[0-9]*)?$'))), false) AS numeric
  FROM dense_split
), dense_mode AS (
  SELECT width AS mode_width FROM dense_num WHERE numeric GROUP BY width
  ORDER BY count(*) DESC, width ASC LIMIT 1
), dense_checked AS (
  SELECT d.*, CASE WHEN NOT numeric THEN 'bad_number' WHEN width <> mode_width THEN 'bad_width' END AS reason
  FROM dense_num d, dense_mode
)
SELECT file_name, line_no, value AS raw, reason FROM dense_checked WHERE reason IS NOT NULL
