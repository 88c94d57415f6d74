"""Language-model scoring with context-tree weighting code lengths and a unigram baseline."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.context_tree import byte_ngram_splitter, ngram_code_lengths
from seatcast.llm.terms import (
    HEAD_TERMS,
    Splitter,
    TermLookupTable,
    hash_long_strings,
    count_terms,
    sum_term_values_by_document,
)
from seatcast.session import run_concurrently


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace and append an empty end-of-text token."""
    empty, space = pa.array(["", " "], texts.type)
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return hash_long_strings(words.flatten()), pc.list_parent_indices(words).to_numpy()


WORD_SPLITTER = Splitter(_words, "string")


def _build_unigram_table(docs: DataFrame, is_training: Column) -> tuple[DataFrame, int]:
    """Return each word's contribution to the baseline score, and the training token count."""
    word_counts_df = count_terms(docs, WORD_SPLITTER, is_training)
    totals_df = word_counts_df.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    )
    train_tokens, vocab_size = totals_df.first()
    unigrams_df = word_counts_df.select(
        "term",
        "count",
        F.lit(1.0).alias("n_tokens"),
        (F.col("trained") > 0).cast("double").alias("n_known"),
        F.log10(
            (F.col("trained") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        ).alias("base_score"),
    )
    return unigrams_df, train_tokens


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = 4, head: int = HEAD_TERMS
) -> DataFrame:
    """Score every row with models trained on the rows where ``is_training`` is true.

    ``score`` is the log10 probability of the text and its end-of-text marker under context-tree
    weighting with up to ``depth`` bytes of context. ``bits_per_byte`` is the code length per byte,
    counting the marker as one byte. ``base_score`` is the log10 probability under a word unigram
    model with add-0.5 smoothing, trained on ``train_tokens`` tokens. ``n_tokens`` counts the text's
    tokens, including the marker, and ``n_known`` counts those seen in training. The first two
    output columns are ``doc_id`` and ``held_out``.

    Both models lowercase A-Z. Null or empty text is scored as just the marker. Rows where
    ``is_training`` is null are held out. Duplicate rows are each counted and scored. With no
    training rows, each byte costs 8 bits. Counts are never pruned, so the models grow with the
    corpus; only their ``head`` most frequent entries are broadcast. Text is never truncated, other
    columns are ignored, and empty input returns an empty result.
    """
    ngram_splitter = byte_ngram_splitter(depth)
    code_lengths_df, (unigrams_df, train_tokens) = run_concurrently(
        docs.sparkSession,
        lambda: ngram_code_lengths(
            count_terms(docs, ngram_splitter, is_training), depth
        ),
        lambda: _build_unigram_table(docs, is_training),
    )
    passthrough_cols = [
        F.col("doc_id"),
        (~is_training.eqNullSafe(True)).alias("held_out"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n_bytes"),
    ]
    lookup_tables = TermLookupTable(
        code_lengths_df, ngram_splitter, head
    ), TermLookupTable(unigrams_df, WORD_SPLITTER, head)
    return sum_term_values_by_document(docs, passthrough_cols, *lookup_tables).select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )
