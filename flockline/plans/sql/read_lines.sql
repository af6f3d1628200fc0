-- read lines: the result stated in DuckDB SQL over the line tables.
SELECT regexp_replace(value, '\r$', '') AS value FROM post_lines
