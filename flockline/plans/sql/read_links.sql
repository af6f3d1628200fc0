-- read links: the result stated in DuckDB SQL over the line tables.
WITH t AS (SELECT regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS tok FROM follow_lines)
SELECT tok[1] AS src, tok[2] AS dst FROM t WHERE len(tok) >= 2
