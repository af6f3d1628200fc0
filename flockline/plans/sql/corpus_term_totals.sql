-- corpus term totals: the result stated in DuckDB SQL over the line tables.
WITH terms_tok AS (
  SELECT file_name, line_no, value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM term_count_lines
), terms_split AS (
  SELECT *, list_filter(string_split(t, ' '), lambda x: x <> '') AS tok FROM terms_tok
  WHERE t <> '' AND NOT starts_with(t, '#')
), terms_parsed AS (
  SELECT *, tok[2:] AS terms,
         list_transform(tok[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
         list_transform(tok[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
  FROM terms_split
), terms_checked AS (
  SELECT *, CASE
      WHEN NOT regexp_matches(tok[1], '^[+-]?[0-9]+(\.[0-9]*)?$') THEN 'bad_label'
      WHEN NOT coalesce(list_bool_and(list_transform(terms, lambda x: regexp_matches(x, '^[+-]?[0-9]+:[+-]?[0-9]+(\.[0-9]*)?$'))), true)
           OR list_count(idx) < len(idx) THEN 'bad_term'
      WHEN NOT coalesce(list_bool_and(list_transform(idx, lambda i: i >= 1)), true)
           OR idx <> list_sort(list_distinct(idx)) THEN 'bad_order' END AS reason
  FROM terms_parsed
), docs AS (
  SELECT CAST(tok[1] AS DOUBLE) AS label, list_transform(idx, lambda i: i - 1) AS indices, vals AS "values"
  FROM terms_checked WHERE reason IS NULL
), e AS (SELECT unnest(indices) AS term_index, unnest("values") AS v FROM docs)
SELECT term_index::INTEGER AS term_index, sum(v) AS total, count(*) AS doc_rows FROM e GROUP BY term_index
