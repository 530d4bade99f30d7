"""Read CSV files of any size in parallel, as blocks of complete records.

A quoted field may span lines, so a task cannot find record boundaries on its own. Each chunk of lines
therefore computes its ending quote state for both possible starting states (inside or outside quotes).
A prefix scan over these states finds the chunks that start on a record boundary, and every other chunk
is merged into the preceding block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pictopic.operators.csv_files import ends_inside_quotes, first_record
from pictopic.sources.files import file_name_from_uri, read_skipped_files

LINES_PER_CHUNK = 4096


def read_csv_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one or more rows of ``file_name``, ``block_no`` and ``content``.

    Concatenating ``content`` in ``block_no`` order reproduces the file. Every block after the first includes
    the file's ``header_line``. A file that Spark skips produces a single block with empty or null content.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.concat("value", F.lit("\n")).alias("text"),
    )
    chunk_key = F.struct(
        "split", F.expr(f"line_no DIV {LINES_PER_CHUNK}").alias("number")
    ).alias("chunk")
    chunks = lines.groupBy("path", "file_size", chunk_key).agg(
        _concat_text_in_order("line_no").alias("text")
    )
    assigned_chunks = chunks.join(_assign_chunks_to_blocks(chunks), ["path", "chunk"])
    text = _concat_text_in_order("chunk")
    content = F.when(F.bool_or("overlong"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    blocks = assigned_chunks.groupBy("path", "block_no", "header_line").agg(
        content.alias("content")
    )
    file_blocks = blocks.select(
        file_name_from_uri(F.col("path")).alias("file_name"),
        "block_no",
        "header_line",
        "content",
    )
    skipped_files = read_skipped_files(spark, path).selectExpr(
        "file_name", "0 AS block_no", "CAST(content AS STRING) AS content"
    )
    return file_blocks.unionByName(skipped_files, allowMissingColumns=True)


def _concat_text_in_order(order: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, "text")))["text"], ""
    )


def _assign_chunks_to_blocks(chunks: DataFrame) -> DataFrame:
    """Return each chunk's block number and header. ``overlong`` flags a trailing newline not in the source file."""
    text = F.col("text")
    running_window = Window.partitionBy("path").orderBy("chunk")
    summaries = chunks.select(
        "path",
        "chunk",
        "file_size",
        F.octet_length(text).alias("n_bytes"),
        ends_inside_quotes(text).cast("int").alias("from_outside"),
        ends_inside_quotes(F.concat(F.lit('"'), text)).cast("int").alias("from_inside"),
        F.when(F.col("chunk.split") == 0, first_record(text)).alias("first_record"),
    )
    # A chunk preserves the quote state, flips it, or resets it to a fixed value. Only flips since the last reset count.
    with_flip_counts = summaries.withColumn(
        "n_flips",
        F.count_if(F.col("from_outside") > F.col("from_inside")).over(running_window),
    )
    reset_offset = F.when(
        F.col("from_outside") == F.col("from_inside"),
        F.col("from_outside") - F.col("n_flips"),
    )
    ends_inside = (
        F.coalesce(
            F.last(reset_offset, ignorenulls=True).over(running_window), F.lit(0)
        )
        + F.col("n_flips")
    ) % 2
    block_no = F.count_if(F.col("ends_inside") == 0).over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_flip_counts.withColumn("ends_inside", ends_inside).select(
        "path",
        "chunk",
        block_no.alias("block_no"),
        F.when(block_no > 0, F.first("first_record").over(running_window)).alias(
            "header_line"
        ),
        (F.sum("n_bytes").over(running_window) == F.col("file_size") + 1).alias(
            "overlong"
        ),
    )
