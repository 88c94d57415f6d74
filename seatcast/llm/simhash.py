"""SimHash near-duplicate detection: group documents by Hamming distance between fingerprints."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.batches import apply_text_udf
from seatcast.llm.components import connected_components
from seatcast.llm.rows import document_key, pack_row, row_hash, unpack_row
from seatcast.llm.vantage import DEFAULT_SHARD_SIZE, find_spanning_edges
from seatcast.operators.joins import broadcast_if_small, lookup_join
from seatcast.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row fingerprints, each fingerprint's component, and each component's ``first`` key."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    fingerprint_col = apply_text_udf(compute_fingerprints, "long")
    fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    nulls_last = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, shard_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["key"].alias("first")
    )
    return fingerprints, members.drop("first"), representatives


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = DEFAULT_SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group ``component_id``.

    Two fingerprints match if they differ in at most ``max_distance`` bits; the search is exact. A
    group is a connected component of matches, identified by its smallest ``doc_id``, or null if it
    has none. Texts with no words, including null texts, have fingerprint 0 and are matched
    normally. Rows with duplicate ids are each grouped by their own text. Fingerprints are
    deduplicated before the search, so exact copies add no search cost. Texts are never truncated,
    other columns are ignored, and empty input gives an empty result.
    """
    fingerprints, members, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance, shard_size
    )
    groups = lookup_join(members, representatives, ["component"])
    return lookup_join(fingerprints, groups, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = DEFAULT_SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, per ``near_duplicate_groups`` group.

    Null ids sort last. Ties between rows with the same id are broken by row content alone. All
    columns are preserved, regardless of name. Rows are filtered within their partitions and are
    shuffled only if the set of keys to drop is too large to broadcast.
    """
    fingerprints, _, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance, shard_size
    )
    retained_keys = representatives.selectExpr("first AS key", "true AS wins")
    key_counts = fingerprints.groupBy("key").count().join(retained_keys, "key", "left")
    duplicate_keys = materialize(key_counts.filter("wins IS NULL OR count > 1"))
    packed = pack_row(docs, key=document_key())

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            packed, broadcast_if_small(keys.select("key"), F.lit(64)), ["key"], how
        )

    deduplicated = filter_by_keys(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("wins")
    if not tied_keys.isEmpty():
        tied_rows = filter_by_keys(tied_keys, "left_semi").groupBy("key")
        deduplicated = deduplicated.unionByName(
            tied_rows.agg(F.min_by("row", row_hash()).alias("row"))
        )
    return unpack_row(deduplicated)
