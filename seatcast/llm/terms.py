"""Count the terms in a corpus and sum per-term values for each document.

A term is any unit produced by a ``Splitter``, such as a word or a byte n-gram.
"""

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.batches import (
    to_list_array,
    apply_text_udf,
    slice_by_bytes,
    to_struct_array,
    sanitize_text,
)
from seatcast.operators.joins import lookup_join
from seatcast.session import materialize, ship_package

HEAD_TERMS = 1 << 19

_DIGEST_BYTES = 64


class Splitter(NamedTuple):
    """A tokenizer whose ``split`` returns a batch's terms and their text indices, in text order.

    Any term may be broadcast, so terms must be numbers or strings capped by ``hash_long_strings``.
    """

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    term_type: str


def hash_long_strings(strings: pa.Array) -> pa.Array:
    """Replace each string of at least ``_DIGEST_BYTES`` bytes with its SHA-256 hex digest.

    The remaining strings are shorter than a digest, so they cannot collide with one.
    """
    is_long = pc.greater_equal(pc.binary_length(strings), _DIGEST_BYTES)
    long_values = strings.filter(is_long).cast(pa.large_binary()).to_pylist()
    digests = pa.array(
        [hashlib.sha256(value).hexdigest() for value in long_values], strings.type
    )
    return pc.replace_with_mask(strings, is_long, digests) if long_values else strings


def count_terms(docs: DataFrame, splitter: Splitter, is_training: Column) -> DataFrame:
    """Count each distinct ``term`` in all rows (``count``) and in training rows (``trained``)."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                terms, text_indices = splitter.split(batch["text"][row_slice])
                encoded = pc.dictionary_encode(terms)
                train_mask = batch["training"][row_slice].to_numpy(zero_copy_only=False)
                bins = 2 * encoded.indices.to_numpy() + train_mask[text_indices]
                counts = np.bincount(bins, minlength=2 * len(encoded.dictionary))
                held_out_counts = counts[0::2]
                train_counts = counts[1::2]
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary,
                        "count": held_out_counts + train_counts,
                        "trained": train_counts,
                    }
                )

    texts = docs.select(
        sanitize_text().alias("text"), is_training.eqNullSafe(True).alias("training")
    )
    counts = texts.mapInArrow(
        count_partition, f"term {splitter.term_type}, count long, trained long"
    )
    totals = (F.sum(name).alias(name) for name in ("count", "trained"))
    return materialize(counts.groupBy("term").agg(*totals))


class TermLookupTable:
    """Numeric values per term, taken from all ``table`` columns except ``term`` and ``count``.

    Up to ``head`` of the most frequent terms are broadcast and looked up map-side. The remaining
    tail terms are joined once per text that contains them, so the join has no hot keys. The table
    can be any size, and ``head`` affects performance only.
    """

    def __init__(self, table: DataFrame, splitter: Splitter, head: int = HEAD_TERMS):
        self.values = [name for name in table.columns if name not in ("term", "count")]
        self._table = table
        self._splitter = splitter
        self._head = head

    def _commonest(self) -> pa.Table:
        """Collect the most frequent terms, taking as many whole log2 buckets as fit in ``head``."""
        count_bucket = F.floor(F.log2("count"))
        min_bucket, total_terms = None, 0
        for bucket, n_terms in sorted(
            self._table.groupBy(count_bucket).count().collect(), reverse=True
        ):
            total_terms += n_terms
            if total_terms > self._head:
                break
            min_bucket = bucket
        return (
            self._table.where(count_bucket >= F.lit(min_bucket))
            .select("term", *self.values)
            .toArrow()
        )

    def head_sums(self) -> Column:
        """Return a struct of each value summed over a text's head terms, plus its tail terms.

        The tail is in ``rest``, as parallel arrays of each distinct ``term`` and its frequency in
        the text (``times``).
        """
        head_terms = self._commonest()
        split = self._splitter.split
        value_cols = self.values
        head = self._table.sparkSession.sparkContext.broadcast(
            _BroadcastTerms(head_terms)
        )

        def sum_head_values(texts: pa.Array) -> pa.Array:
            terms, text_indices = split(texts)
            encoded = pc.dictionary_encode(terms)
            head_indices = head.value.find(encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
            values = {
                name: head.value.columns[name][head_indices] for name in value_cols
            }
            sums = {
                name: np.bincount(text_indices, values[name], len(texts))
                for name in value_cols
            }
            tail = np.flatnonzero(head_indices < 0)
            return to_struct_array(
                **sums,
                rest=_count_terms_per_text(
                    encoded.take(tail), text_indices[tail], len(texts)
                ),
            )

        value_fields = "".join(f"{name}: double, " for name in value_cols)
        tail_schema = (
            f"struct<term: array<{self._splitter.term_type}>, times: array<int>>"
        )
        return apply_text_udf(
            sum_head_values, f"struct<{value_fields}rest: {tail_schema}>"
        )

    def rest_sums(self, tail_terms: DataFrame) -> DataFrame:
        """Sum each value per ``row_id``, given rows of ``row_id``, ``term`` and ``times``."""
        joined = lookup_join(tail_terms, self._table.drop("count"), ["term"], "inner")
        sums = (F.sum(F.col(name) * F.col("times")).alias(name) for name in self.values)
        return joined.groupBy("row_id").agg(*sums)


def _count_terms_per_text(
    terms: pa.DictionaryArray, text_indices: np.ndarray, n_texts: int
) -> pa.StructArray:
    """Return the distinct terms of each text and their frequencies."""
    vocab_size = max(len(terms.dictionary), 1)
    pair_keys = text_indices.astype(np.int64) * vocab_size + terms.indices.to_numpy()
    unique_keys, counts = np.unique(pair_keys, return_counts=True)
    text_ids, term_ids = np.divmod(unique_keys, vocab_size)
    return to_struct_array(
        term=to_list_array(terms.dictionary.take(term_ids), text_ids, n_texts),
        times=to_list_array(counts.astype(np.int32), text_ids, n_texts),
    )


class _BroadcastTerms:
    """Broadcast terms and their values. The index is built lazily, once per worker."""

    def __init__(self, table: pa.Table):
        self._terms, self._index = table["term"], None
        # Append a 0 to each column so that index -1, returned for missing terms, maps to 0.
        value_cols = table.column_names[1:]
        self.columns = {
            name: np.append(table[name].to_numpy(), 0.0) for name in value_cols
        }

    def find(self, terms: pa.Array) -> np.ndarray:
        if self._index is None:
            self._index = pd.Index(self._terms.to_numpy())
        return self._index.get_indexer(terms.to_numpy(zero_copy_only=False))


def sum_term_values_by_document(
    docs: DataFrame, passthrough_cols: list[Column], *tables: TermLookupTable
) -> DataFrame:
    """Return each row's ``passthrough_cols`` and each table's values summed over its terms."""
    head_cols = [table.head_sums().alias(f"head_{i}") for i, table in enumerate(tables)]
    partial_sums = docs.select(F.struct(*passthrough_cols).alias("carried"), *head_cols)
    partial_sums = materialize(
        partial_sums.withColumn("row_id", F.monotonically_increasing_id())
    )
    joined, totals = partial_sums, []
    for i, table in enumerate(tables):
        head = F.col(f"head_{i}")
        tail_arrays = partial_sums.select("row_id", f"head_{i}.rest.*")
        tail_terms = tail_arrays.select(
            "row_id", F.inline(F.arrays_zip("term", "times"))
        )
        joined = joined.join(table.rest_sums(tail_terms), "row_id", "left")
        totals += [
            (head[name] + F.coalesce(name, F.lit(0))).alias(name)
            for name in table.values
        ]
    return joined.select("carried.*", *totals)
