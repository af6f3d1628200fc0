-- link rank report: the result stated in DuckDB SQL over the line tables.
WITH t AS (SELECT regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS tok FROM follow_lines),
links AS MATERIALIZED (SELECT DISTINCT tok[1] AS src, tok[2] AS dst FROM t WHERE len(tok) >= 2),
lout AS MATERIALIZED (SELECT src, count(*) AS n FROM links GROUP BY src),
q0 AS MATERIALIZED (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM links),
q1 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q0 q ON q.id = l.src GROUP BY l.dst),
q2 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q1 q ON q.id = l.src GROUP BY l.dst),
q3 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q2 q ON q.id = l.src GROUP BY l.dst),
q4 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q3 q ON q.id = l.src GROUP BY l.dst),
q5 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q4 q ON q.id = l.src GROUP BY l.dst),
q6 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q5 q ON q.id = l.src GROUP BY l.dst),
q7 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q6 q ON q.id = l.src GROUP BY l.dst),
q8 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q7 q ON q.id = l.src GROUP BY l.dst),
q9 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q8 q ON q.id = l.src GROUP BY l.dst),
q10 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q9 q ON q.id = l.src GROUP BY l.dst),
q11 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q10 q ON q.id = l.src GROUP BY l.dst),
q12 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q11 q ON q.id = l.src GROUP BY l.dst),
q13 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q12 q ON q.id = l.src GROUP BY l.dst),
q14 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q13 q ON q.id = l.src GROUP BY l.dst),
q15 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q14 q ON q.id = l.src GROUP BY l.dst),
q16 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q15 q ON q.id = l.src GROUP BY l.dst),
q17 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q16 q ON q.id = l.src GROUP BY l.dst),
q18 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q17 q ON q.id = l.src GROUP BY l.dst),
q19 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q18 q ON q.id = l.src GROUP BY l.dst),
q20 AS MATERIALIZED (
  SELECT l.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(q.rank / o.n) AS rank
  FROM links l JOIN lout o ON o.src = l.src JOIN q19 q ON q.id = l.src GROUP BY l.dst)
SELECT CAST(row_number() OVER (ORDER BY round(rank / pow(10, floor(log10(rank))), 11) * pow(10, floor(log10(rank))) DESC, id ASC) AS INTEGER) AS position, id, rank
FROM q20 ORDER BY round(rank / pow(10, floor(log10(rank))), 11) * pow(10, floor(log10(rank))) DESC, id ASC LIMIT 11
