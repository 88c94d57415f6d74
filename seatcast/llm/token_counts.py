"""Find document boundaries and lengths in flat, unindexed token files.

Files are split into blocks, and each block is scanned independently for the end-of-document token.
A prefix scan over the block summaries then gives each block the number of preceding documents and
the start offset of its first document, which may be any number of blocks earlier.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm import scans, token_files
from seatcast.session import materialize, ship_package
from seatcast.sources.files import qualify_path

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_RANGE = 64
_SEPARATOR_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first": pa.int64(),
        "ends": pa.list_(pa.int64()),
        "open_end": pa.int64(),
    }
)


def _blocks(
    spark: SparkSession,
    input_dir: str,
    pattern: str,
    token_bytes: int,
    block_tokens: int,
) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
    )
    truncation_error = "raise_error(concat(path, ' ends in the middle of a token'))"
    file_sizes = files.filter("length > 0").selectExpr(
        "path AS file",
        f"if(length % {token_bytes} = 0, length div {token_bytes}, {truncation_error}) AS file_tokens",
    )
    blocks = file_sizes.withColumn(
        "first", F.expr(f"explode(sequence(0L, file_tokens - 1, {block_tokens}L))")
    )
    # An explicit partition count stops AQE from coalescing these small but expensive partitions.
    return blocks.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "first"
    )


def scan_documents(
    spark: SparkSession,
    input_dir: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``input_dir``, whose files hold token ids as NumPy ``dtype``.

    Each row has the ``file``, the document's zero-based ``ordinal`` in that file, its ``start``
    token offset, and ``n_tokens`` excluding the separator. Two consecutive separators delimit a
    document of 0 tokens. Tokens after a file's last separator form a document with ``terminated``
    set to false; documents never span files. Empty files and directories produce no rows, and a
    file truncated mid-token raises an error. Files and documents can be any length.
    """
    ship_package(spark)

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            offset = block["first"]
            file_tokens = block["file_tokens"]
            count = min(block_tokens, file_tokens - offset)
            with token_files.open_input_file(block["file"]) as file:
                tokens = token_files.read_tokens(file, dtype, offset, count)
            block["ends"] = np.flatnonzero(tokens == separator) + offset
            is_unterminated = (
                offset + len(tokens) == file_tokens and tokens[-1] != separator
            )
            block["open_end"] = file_tokens if is_unterminated else None
            yield pa.RecordBatch.from_pylist([block], _SEPARATOR_SCAN_SCHEMA)

    token_bytes = np.dtype(dtype).itemsize
    blocks = _blocks(
        spark, qualify_path(spark, input_dir), pattern, token_bytes, block_tokens
    )
    scanned = blocks.mapInArrow(
        find_separators, "file string, first long, ends array<long>, open_end long"
    )
    summaries = materialize(scanned).selectExpr(
        "file AS group",
        f"first div {block_tokens * _BLOCKS_PER_RANGE} AS range",
        "first",
        "if(open_end IS NULL, ends, array_append(ends, open_end)) AS ends",
        "open_end",
    )
    with_offsets = scans.prefix_scan(
        summaries,
        ["first"],
        earlier=scans.running_sum(F.size("ends")),
        carried=scans.running_max(F.array_max("ends") + 1),
    )
    bounds = "transform(ends, (end, i) -> struct(i, if(i = 0, carried, ends[i - 1] + 1), end))"
    return with_offsets.select(
        "*", F.expr(f"inline({bounds}) AS (i, start, end)")
    ).selectExpr(
        "group AS file",
        "earlier + i AS ordinal",
        "start",
        "end - start AS n_tokens",
        "NOT end <=> open_end AS terminated",
    )
