"""Token-id files: Parquet tables with one list of ids for each document, in document order.

The lists are dictionary-encoded while a row group has few distinct ids and delta-encoded
otherwise. Row groups and pages are small and carry minimum and maximum, so that a reader
gets single documents, or only the lengths, without reading the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockline.llm import arrays
from flockline.llm.tokens import id_lists, library_encoder, shared_file

ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 32 << 20, 256 << 10, 2_000


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encodes the ``text`` of all documents and writes them to a new folder in ascending ``doc_id`` order.

    Each file holds a range of ids. Columns: file_no, doc_id, start_in_file (ids before the
    document), n_tokens and token_ids, which end with ``end_id``. A null or empty text gives
    the end id alone, repeated ids are kept in order of their texts, an empty table gives
    files without rows, and other columns are left out.
    """
    shared = shared_file(documents.sparkSession, tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = library_encoder(shared.value), 0
        for batch in batches:
            for first, last in arrays.slices(batch["text"]):
                ids, lengths = encoder(batch["text"][first:last])
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                starts = before + np.cumsum(lengths) - lengths
                before += int(lengths.sum())
                columns = [batch["doc_id"][first:last], pa.array(starts), pa.array(lengths), id_lists(ids, lengths)]
                yield pa.record_batch(columns, ["doc_id", "start_in_file", "n_tokens", "token_ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(encoded, f"doc_id {kind}, start_in_file bigint, n_tokens bigint, token_ids array<int>")
        .withColumn("file_no", F.spark_partition_id())
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .parquet(path)
    )


def read_token_files(spark, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids of all documents before each.

    Only the columns that the caller selects are read from the lists' files.
    """
    files = spark.read.parquet(path)
    lengths = files.groupBy("file_no").agg(F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = lengths.select("file_no", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    return files.join(starts, "file_no").select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "token_ids")
