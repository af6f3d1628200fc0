"""Secrets in texts: candidates by their shape, and a random forest that removes false findings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockline.llm.storage import written

#: Words in a candidate that real secrets lack.
DICTIONARY = "example sample test dummy default version build release image file path page user admin index data model config chapter section".split()
#: Neighbouring words that announce a secret, or another kind of number.
SECRET_WORDS = "password passwd secret token apikey api_key api-key access_key credential auth bearer private".split()
OTHER_WORDS = "sha256 sha1 md5 checksum digest commit uuid isbn order card invoice phone".split()
#: Parts of a path or source name under which keys are mostly made up.
EXAMPLE_PATHS = "test example sample fixture docs".split()

#: Issued keys that their beginning gives away.
ISSUED = r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36,}+|sk_live_[A-Za-z0-9]{16,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-]))"

#: Runs of key characters with a digit among them, at least this long.
LEAST_LENGTH = 16
RUN = rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}+"

#: What stands before a value that is assigned to a secret's name, and before a password in an address.
NAMED = rf"(?i:{'|'.join(SECRET_WORDS)})[\w.-]{{0,30}}[\"'`]?\s{{0,20}}(?::=|=>|==?|:)\s{{0,20}}[\"'`]?"
LOGIN = r"://[^\s:/@\"'<>]{0,200}:"
PASSWORD = rf"(?<=:)(?<={LOGIN})[^\s/\"'<>]+(?=@)"
#: Values in quotes reach to the closing quote, and others to a space, a quote, closing marks or the next assignment.
QUOTED = "|".join(rf"(?<={q})(?:[^{q}\\\r\n]|\\.)++(?={q})" for q in "\"'`")
BARE = r"(?:[^\s\"'`.,;&)\]}]|(?![.,;&)\]}]{1,4}(?:[\s\"'`]|\z))(?![,;&]\s{0,3}[\w.-]{1,40}\s{0,3}=)[.,;&)\]}])++"
ASSIGNED = rf"(?<=[\s:=>\"'`])(?=\S)(?<=[:=>]\s{{0,20}}[\"'`]?)(?<={NAMED})(?:{QUOTED}|{BARE})"

#: Assigned values that only stand for one: variables, gaps to fill in, calls and marks.
STAND_IN = r"^(?:\$[{(].*|\$[A-Z_]+|<.*|\{\{.*|%[sd(].*|.*[(\[]|\W+|(?i:none|null|true|false))$"

#: Characters before and after a candidate that count as its neighbourhood.
NEAR = 40
#: The neighbourhood before a place. A character may take two of Java's, hence twice as many at the start.
BEFORE = rf"(?<=(\A.{{0,{2 * NEAR}}}|(?![\uDC00-\uDFFF]).{{{NEAR}}}))"

#: What the forest looks at.
FEATURES = ["length", "digits", "capitals", "distinct", "transitions", "letter_runs", "covered", "example_path", "secret_word", "other_word", "assigned", "symbols", "named"]

#: Distinct findings that the forest is trained on at most: harmless ones and secrets.
MOST_TRAINING = (20_000, 20_000)


def occurrences(text: Column, pattern: str) -> Column:
    """Every place where a text has the pattern, which has no groups: value, before, after."""
    whole = F.lit(rf"(?s)(?=({pattern})(.{{0,{NEAR}}})){BEFORE}")
    value, after, before = (F.regexp_extract_all(text, whole, F.lit(k)) for k in (1, 2, 3))
    return F.arrays_zip(value.alias("value"), before.alias("before"), after.alias("after"))


def candidates(documents: DataFrame) -> DataFrame:
    """One row for each place of a candidate in each whole text: doc_id, path, value, before, after.

    Candidates are issued keys, long runs of key characters, values assigned to a secret's name,
    and passwords in addresses; one may lie within another. ``path`` is the document's source. A
    null or empty text has no candidate.
    """
    runs = f"{ISSUED}|{RUN}"
    assigned = F.filter(occurrences(F.col("text"), f"{PASSWORD}|{ASSIGNED}"), lambda x: ~x["value"].rlike(rf"^(?:{runs})\z"))  # those are found as runs
    return documents.select("doc_id", F.col("source").alias("path"), F.inline(F.concat(occurrences(F.col("text"), runs), assigned)))


def with_features(findings: DataFrame) -> DataFrame:
    """Adds what the forest looks at to rows of path, value, before and after."""
    value, length = F.col("value"), F.length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    any_of = lambda text, words: F.lower(F.coalesce(text, F.lit(""))).rlike("|".join(words)).cast("double")
    columns = {
        "length": length,
        "digits": count("[0-9]") / length,
        "capitals": count("[A-Z]") / length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "transitions": count("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])") / length,
        "letter_runs": F.length(F.regexp_replace(value, "[A-Za-z]{5,}", "")) / length,
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / length,
        "example_path": any_of(F.col("path"), EXAMPLE_PATHS),
        "secret_word": any_of(F.concat("before", F.left(value, F.lit(12))), SECRET_WORDS),
        "other_word": any_of(F.col("before"), OTHER_WORDS),
        "assigned": F.col("before").rlike("[=:]\\s*[\"']?$").cast("double"),
        "symbols": count("[^\\p{L}0-9]") / length,
        "named": (F.col("before").rlike(f"{NAMED}$") | (F.col("before").rlike(r"(?:://|^)[^\s:/@\"'<>]*:$") & F.col("after").startswith("@"))).cast("double"),
    }
    return findings.withColumns({k: x.cast("double") for k, x in columns.items()})


def is_issued() -> Column:
    return F.col("value").rlike(rf"^{ISSUED}\z")


def sure_label() -> Column:
    """Labels findings that need no judgement, and leaves the others null.

    Issued keys and values assigned to a secret's name are secrets; numbers, dictionary words
    and values announced as something else are none. Of values with a secret's name, those of
    letters with digits or symbols are secrets, and stand-ins and words after a colon are none.
    """
    value, named = F.col("value"), F.col("named") == 1
    harmless = (F.col("digits") == 1) | (F.col("covered") > 0.3) | ((F.col("other_word") == 1) & (F.col("secret_word") == 0)) | (F.col("letter_runs") < 0.4)
    assigned = (F.col("secret_word") == 1) & (F.col("assigned") == 1)
    mixed = value.rlike(r"^(?=.*\p{L})(?=.*[0-9!@#$%^&*+~?])\S{6,}$") & (F.col("covered") <= 0.3)
    word = value.rlike(r"^[\p{L}\s.,_-]+$") & F.col("before").rlike(r":\s*$")
    of_named = F.when(value.rlike(STAND_IN) | word, 0.0).when(mixed, 1.0)
    return F.when(is_issued(), 1.0).when(named, of_named).when(harmless, 0.0).when(assigned, 1.0)


def training_rows(labelled: DataFrame, most: tuple[int, int] = MOST_TRAINING) -> DataFrame:
    """The label and features of distinct findings, at most so many with 0 and with 1 as ``most`` says.

    Those with the lowest hashes are taken of each label apart, so a rare label is never missing
    and copies of one value take a single place.
    """
    rows = labelled.where("label is not null").select(F.xxhash64("value", *FEATURES).alias("_order"), F.col("label").cast("double").alias("label"), *FEATURES).distinct()
    parts = [rows.where(F.col("label") == k).orderBy("_order", *FEATURES).limit(most[k]) for k in (0, 1)]
    return parts[0].union(parts[1]).drop("_order")


def train(labelled: DataFrame, most: tuple[int, int] = MOST_TRAINING) -> RandomForestClassificationModel | float:
    """Fits the forest to findings with features and ``label`` (1: a secret).

    Both labels weigh the same, however many rows they have. With labels of one kind, that
    label is returned instead, and 0 without any.
    """
    sample = training_rows(labelled, most).cache()
    counts = {x.label: x["count"] for x in sample.groupBy("label").count().collect()}
    kinds = list(counts)
    if len(kinds) == 2:
        weighted = sample.withColumn("_weight", F.when(F.col("label") == 1, counts[0.0] / counts[1.0]).otherwise(1.0))
        forest = RandomForestClassifier(featuresCol="_features", weightCol="_weight", numTrees=30, maxDepth=6, seed=5, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")
        kinds = [forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(weighted))]
    sample.unpersist()
    return kinds[0] if kinds else 0.0


def scan(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The distinct candidates of each document with ``score`` (0 to 1) and ``is_secret``.

    Every place of a value is scored with its own neighbourhood, and the highest score counts;
    ``before`` and ``after`` are those of that place. Issued keys always score 1. The forest learns from ``labelled`` findings
    (path, value, before, after, label), or else from those of the documents themselves that need
    no judgement. Repeated rows give repeated findings, and an empty table gives none.
    """
    rows = documents.withColumn("doc_id", F.struct("doc_id", F.monotonically_increasing_id().alias("row")))
    findings = with_features(written(candidates(rows), "findings"))  # texts are searched once
    forest = train(with_features(labelled) if labelled is not None else findings.withColumn("label", sure_label()))
    if isinstance(forest, float):
        scored = findings.withColumn("score", F.lit(forest))
    else:
        scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(findings)).withColumn("score", vector_to_array("_probability")[1])
    scored = scored.withColumn("score", F.when(is_issued(), 1.0).otherwise(F.col("score")))
    best = scored.groupBy("doc_id", "path", "value").agg(F.max(F.struct("score", "before", "after")).alias("best"))
    return best.select("doc_id.doc_id", "path", "value", "best.before", "best.after", "best.score", (F.col("best.score") >= 0.5).alias("is_secret"))


def redact(documents: DataFrame, findings: DataFrame, mark: str = "<secret>") -> DataFrame:
    """Replaces the secrets among the findings in the texts of their documents; all rows and columns stay.

    A short value is replaced where it stands between other characters than letters and digits, so a
    password that is also a part of ordinary words leaves these alone. A value as long as a
    key is replaced wherever it is found. Null texts stay null, and no findings change nothing.
    """
    values = findings.where("is_secret").groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("value").alias("_values"))
    longest_first = F.array_sort("_values", lambda a, b: F.length(b) - F.length(a))
    alone = lambda value: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    quoted = mark.replace("\\", r"\\").replace("$", r"\$")

    def hidden(text: Column, value: Column) -> Column:
        return F.when(F.length(value) < LEAST_LENGTH, F.regexp_replace(text, alone(value), F.lit(quoted))).otherwise(F.replace(text, value, F.lit(mark)))

    rows = documents.join(values, F.col("doc_id") == F.col("_doc_id"), "left")
    clean = F.aggregate(longest_first, F.col("text"), hidden)
    return rows.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(clean)).select(*documents.columns)
