"""Read arbitrary CSV files as string columns in parallel, even if fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside quotes. However, that depends only on the number of preceding *quote
transitions* (the ``turns`` columns): lines that start outside quotes and end inside, or vice versa.
All splits are therefore read in parallel as plain lines and checkpointed in chunks, with their
transitions counted for both possible initial states of the split. Prefix sums then determine the
actual state. Chunks are split into records locally, and only fragments of records that cross a
chunk boundary are shuffled.
"""

import csv
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.operators.joins import broadcast_if_small
from seatcast.session import materialize, ship_package
from seatcast.sources import files
from seatcast.sources.schemas import SchemaError

CHUNK_BYTES = 1 << 18

# A quoted field longer than this is treated as an unclosed quote.
MAX_FIELD_BYTES = 1 << 27

_SNIFF_BYTES = 1 << 16
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")

_CHUNK_SCHEMA = """file string, split long, first_line long, turns_before array<long>, turns array<long>,
    text binary"""
_SPLIT_KEYS = ["file", "split"]

# A field is either fully quoted, with inner quotes doubled, or does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n][^,\n]*+)?+'

# Match lines that end inside quotes: one pattern for lines that start outside, one for inside.
# Only a field's first character can open quotes, so the quote in 5" nail is a literal.
_QUOTED, _BARE = '(?:[^"]|"")*', '(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = f'(?:(?:"{_QUOTED}")?{_BARE},)*"{_QUOTED}'
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UNCLOSED_QUOTE_PATTERN}$",
    f'^{_QUOTED}(?:"{_BARE},{_UNCLOSED_QUOTE_PATTERN})?$',
)


class CsvError(SchemaError):
    """Raised when a file is malformed CSV or has a missing or inconsistent header."""


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if lines end in a bare CR, otherwise LF (which also covers CRLF)."""
    sample_file = (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("path")
        .first()
    )
    if sample_file is None or sample_file.path.endswith(_COMPRESSED_EXTENSIONS):
        return "\n"
    unquoted = re.sub(
        rb'"[^"]*"?', b"", files.read_first_bytes(spark, sample_file.path, _SNIFF_BYTES)
    )
    return "\r" if b"\r" in unquoted and b"\n" not in unquoted else "\n"


def _count_quote_transitions(
    if_outside: np.ndarray, if_inside: np.ndarray, initial_state: int
) -> int:
    """Count the quote transitions in consecutive lines, given the ``initial_state`` (1 = inside).

    ``if_outside`` and ``if_inside`` flag whether each line ends inside quotes when it starts in
    that state. A line preserves the state, flips it, or resets it to a fixed value, so the state is
    the parity of the flips from the last resetting line onwards.
    """
    flips = np.cumsum(if_outside)
    flips_at_reset = np.maximum.accumulate(
        np.where(if_outside == if_inside, flips - if_outside, -initial_state)
    )
    return int(
        np.count_nonzero(np.diff((flips - flips_at_reset) % 2, prepend=initial_state))
    )


def _build_chunks(
    batches: Iterator[pa.RecordBatch], end: bytes, size: int
) -> Iterator[pa.RecordBatch]:
    """Join each split's lines into chunks of about ``size`` bytes, using line separator ``end``.

    ``turns`` and ``turns_before`` count the quote transitions in and before the chunk. Each is a
    pair: the count if the split starts outside quotes, and the count if it starts inside.
    """
    line_counts = Counter()
    transition_counts = defaultdict(lambda: [0, 0])
    for batch in batches:
        lines, file_ids = batch["line"], batch["file"].dictionary_encode().indices
        ends_inside = np.array(
            [
                pc.match_substring_regex(lines, pattern)
                for pattern in _ENDS_IN_QUOTES_PATTERNS
            ]
        )
        chunk_ids = (
            np.cumsum(pc.binary_length(lines).to_numpy() + 1, dtype=np.int64) // size
        )
        boundaries = (
            np.flatnonzero(
                np.diff(chunk_ids) | np.diff(file_ids) | np.diff(batch["split"])
            )
            + 1
        )
        for start, stop in zip(
            [0, *boundaries.tolist()], [*boundaries.tolist(), len(batch)]
        ):
            split_key = batch["file"][start].as_py(), batch["split"][start].as_py()
            text, prior_transitions = (
                end.join([*lines[start:stop].to_pylist(), b""]),
                transition_counts[split_key],
            )
            states = ((inside + prior_transitions[inside]) % 2 for inside in (0, 1))
            transitions = [
                _count_quote_transitions(*ends_inside[:, start:stop], state)
                for state in states
            ]
            row = (
                *split_key,
                line_counts[split_key],
                prior_transitions,
                transitions,
                text,
            )
            yield pa.record_batch(
                [[value] for value in row], _CHUNK_SCHEMA.split()[::2]
            )
            line_counts[split_key] += stop - start
            transition_counts[split_key] = np.add(
                prior_transitions, transitions
            ).tolist()


def _starts(chunks: DataFrame) -> DataFrame:
    """Resolve the initial quote state and transition counts of each split.

    ``inside`` is 1 if the split starts inside quotes, ``turns`` counts its transitions, and
    ``earlier`` counts those in the file's preceding splits. Like a line, a whole split preserves,
    flips or resets the state.
    """
    split_totals = chunks.groupBy(*_SPLIT_KEYS).agg(
        F.expr("array(sum(turns[0]), sum(turns[1])) AS turns"),
        F.sum(F.length("text")).alias("n_bytes"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def aggregate_preceding(agg_expr: str) -> Column:
        return F.coalesce(F.expr(agg_expr).over(preceding_window), F.lit(0))

    return (
        split_totals.withColumn("flips", aggregate_preceding("sum(turns[0])"))
        .withColumn(
            "settled",
            aggregate_preceding("max(if((turns[0] + turns[1]) % 2 = 1, flips, 0))"),
        )
        .withColumn("inside", F.expr("int((flips - settled) % 2)"))
        .withColumn("turns", F.expr("turns[inside]"))
        .withColumn("earlier", aggregate_preceding("sum(turns)"))
    )


def _read_chunks_with_offsets(
    spark: SparkSession, path: str, end: str, size: int
) -> DataFrame:
    """Read and checkpoint the chunks, with ``turns_before`` counted from the start of each file."""
    ship_package(spark)
    lines = spark.read.text(path, lineSep=end).selectExpr(
        "input_file_name() AS file",
        "input_file_block_start() AS split",
        "binary(value) AS line",
    )
    chunks = materialize(
        lines.mapInArrow(
            lambda batches: _build_chunks(batches, end.encode(), size), _CHUNK_SCHEMA
        )
    )
    splits = materialize(_starts(chunks))

    unclosed_check = splits.groupBy("file").agg(F.expr("sum(turns) % 2 = 1 AS broken"))
    quoted_splits = splits.filter("turns = 0 AND earlier % 2 = 1").groupBy(
        "file", "earlier"
    )
    field_size_check = quoted_splits.agg(
        (F.sum("n_bytes") > MAX_FIELD_BYTES).alias("broken")
    )
    if (
        malformed := unclosed_check.union(field_size_check.drop("earlier"))
        .filter("broken")
        .first()
    ):
        raise CsvError(f"{malformed.file} has a quote that is not closed")

    split_states = splits.select(*_SPLIT_KEYS, "inside", "earlier")
    chunks_with_state = chunks.join(
        broadcast_if_small(split_states, F.octet_length("file") + 48), _SPLIT_KEYS
    )
    count_exprs = {
        "turns_before": "turns_before[inside] + earlier",
        "turns": "turns[inside]",
    }
    return chunks_with_state.withColumns(
        {name: F.expr(expr) for name, expr in count_exprs.items()}
    )


def _split_into_fragments(chunks: DataFrame, end: str) -> DataFrame:
    """Split chunks into record fragments after every unquoted line separator.

    A multiline record spans from one quote transition to the next, so every chunk boundary inside
    it has the same number of preceding transitions. That count is stored in ``open_record`` and
    serves as the grouping key for reassembling the record.
    """
    starts_inside = F.expr("turns_before % 2 = 1")
    transitions_at_end = F.expr("turns_before + turns")
    text = F.concat(
        F.when(starts_inside, '"').otherwise(""), F.col("text").cast("string")
    )
    fragment_pattern = (
        rf'(?!\z)(?:[^"{end}]++|(?<![^,{end}])"(?:[^"]++|"")*+"?+|")*+{end}?+'
    )
    fragments = chunks.withColumn(
        "text", F.regexp_extract_all(text, F.lit(fragment_pattern), 0)
    )
    exploded = fragments.withColumn("last", F.size("text") - 1).select(
        "*", F.posexplode("text")
    )
    is_continuation = starts_inside & F.expr("pos = 0")
    is_incomplete = (transitions_at_end % 2 == 1) & F.expr("pos = last")
    return exploded.select(
        "file",
        F.struct("split", "first_line").alias("place"),
        F.expr("split = 0 AND first_line = 0 AND pos = 0 AS is_header"),
        F.when(is_continuation, F.col("turns_before"))
        .when(is_incomplete, transitions_at_end)
        .alias("open_record"),
        F.when(is_continuation, F.expr("substr(col, 2)"))
        .otherwise(F.col("col"))
        .alias("record"),
    )


def _assemble_records(chunks: DataFrame, end: str) -> DataFrame:
    """Return each ``record`` without its line ending, with its ``file`` and ``is_header`` flag."""
    complete = (
        _split_into_fragments(chunks, end)
        .filter("open_record IS NULL")
        .select("file", "is_header", "record")
    )
    boundary_fragments = _split_into_fragments(
        chunks.filter("turns_before % 2 = 1 OR turns % 2 = 1"), end
    )
    grouped = boundary_fragments.filter("open_record IS NOT NULL").groupBy(
        "file", "open_record"
    )
    sorted_fragments = F.array_sort(F.collect_list(F.struct("place", "record")))[
        "record"
    ]
    reassembled = grouped.agg(
        F.bool_or("is_header"), F.array_join(sorted_fragments, "")
    ).drop("open_record")
    line_ending_length = F.when(F.col("record").endswith("\r\n"), 2).otherwise(1)
    stripped_record = F.substring("record", 1, F.length("record") - line_ending_length)
    return complete.union(materialize(reassembled)).withColumn(
        "record", stripped_record
    )


def _parse_header(records: DataFrame, path: str) -> list[str]:
    """Return the header's column names, suffixing empty or duplicate names with their index."""
    headers = (
        records.filter("is_header")
        .groupBy("record")
        .agg(F.min("file").alias("file"))
        .take(2)
    )
    if len(headers) > 1:
        raise CsvError(
            f"{headers[0].file} and {headers[1].file} have different headers"
        )
    if not headers or not headers[0].record:
        raise CsvError(f"{path} does not start with a header")
    names = {}
    for index, name in enumerate(next(csv.reader([headers[0].record]))):
        while not name or name.lower() in names:
            name = f"{name}_c{index}"
        names[name.lower()] = name
    return list(names.values())


def read_as_strings(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of them, as string columns named by the header.

    Values are not trimmed, and LF, CRLF and CR line endings are supported. Empty fields and missing
    trailing fields are null. Blank lines are skipped, unless there is only one column. A quote in
    an unquoted field is a literal. An unclosed quote fails immediately; a record with more fields
    than the header, or with text after a closing quote, fails when it is evaluated. Every error
    message includes the file name.
    """
    line_sep = _detect_line_separator(spark, path)
    records = _assemble_records(
        _read_chunks_with_offsets(spark, path, line_sep, chunk_bytes), line_sep
    )
    names = _parse_header(records, path)

    record = F.col("record")
    is_valid = record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(names) - 1}}}+\z".replace(
            r"\n", line_sep
        )
    )
    error_message = F.lit(
        f" has a record with more than {len(names)} fields, or a misplaced quote"
    )
    validated_record = F.when(is_valid, record).otherwise(
        F.raise_error(F.concat("file", error_message))
    )
    schema = ", ".join(f"c{index} string" for index in range(len(names)))
    fields = F.from_csv(validated_record, F.lit(schema), {"escape": '"'}).alias(
        "fields"
    )
    data_records = records.filter(
        ~F.col("is_header") & ((record != "") | F.lit(len(names) == 1))
    )
    return data_records.select(fields).select("fields.*").toDF(*names)
