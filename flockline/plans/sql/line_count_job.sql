-- line count job: the result stated in DuckDB SQL over the line tables.
WITH lines AS (SELECT regexp_replace(value, '\r$', '') AS v FROM post_lines)
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(v, 'a')) AS n_lines FROM lines
UNION ALL
SELECT 'b' AS needle, count(*) FILTER (WHERE contains(v, 'b')) AS n_lines FROM lines
