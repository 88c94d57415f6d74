"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on Spark DataFrames.

Each byte is decomposed into eight binary decisions. A decision is identified by the preceding bits
of its byte and has its own context tree, whose nodes are the preceding 0, 1, ... bytes. Each node
averages its Krichevsky-Trofimov (KT) estimate with the product of its children's probabilities.
This mixes over all prunings of the tree, so no depth has to be chosen per context.

The estimates depend only on counts, not on text order, so a single distributed count of byte
n-grams determines the whole model.
"""

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.terms import Splitter
from seatcast.session import materialize

MAX_DEPTH = 6

# This byte never occurs in UTF-8, so it serves as the end-of-text marker and as left padding.
_BOUNDARY = b"\xff"
_NODE_KEY = ["context", "decision"]
_STIRLING_SHIFT = 8


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    text_bytes = texts.cast(pa.binary()).to_pylist()
    padded = b"".join(
        _BOUNDARY * depth + text + _BOUNDARY for text in text_bytes
    ).lower()
    # Sliding big-endian 8-byte window, with the current byte in the least significant position.
    windows = np.ndarray(
        len(padded), ">i8", _BOUNDARY * 8 + padded, offset=1, strides=1
    )
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.cumsum(sizes + depth) - sizes - depth
    is_target = np.ones(len(padded), bool)
    is_target[starts[:, None] + np.arange(depth)] = False
    ngrams = (windows & ((1 << 8 * (depth + 1)) - 1))[is_target]
    return pa.array(ngrams), np.repeat(np.arange(len(texts)), sizes)


def byte_ngram_splitter(depth: int) -> Splitter:
    """Return a splitter that packs each byte and the ``depth`` bytes before it into a long.

    Texts are ASCII-lowercased and terminated with an end-of-text marker.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must lie between 0 and {MAX_DEPTH} bytes")
    return Splitter(functools.partial(_extract_ngrams, depth=depth), "long")


def _log_gamma(x: str) -> str:
    """Return SQL for log-gamma using Stirling's series, shifted for about 11 digits of accuracy."""
    z = f"({x} + {_STIRLING_SHIFT})"
    rising_factorial = " * ".join(f"({x} + {step})" for step in range(_STIRLING_SHIFT))
    series = f"(1 / 12D - (1 / 360D - (1 / 1260D - 1 / 1680D / {z} / {z}) / {z} / {z}) / {z} / {z})"
    constant = math.log(2 * math.pi) / 2
    return f"(({z} - 0.5D) * ln({z}) - {z} + {constant}D + {series} / {z} - ln({rising_factorial}))"


def _kt_log_probability() -> Column:
    """Return the Krichevsky-Trofimov log probability of a node's ``zeros`` and ``ones`` counts."""
    log_gammas = [
        _log_gamma(x) for x in ("zeros + 0.5D", "ones + 0.5D", "zeros + ones + 1D")
    ]
    return F.expr(f"{log_gammas[0]} + {log_gammas[1]} - {log_gammas[2]} - ln(pi())")


def _context_suffix(depth: int) -> Column:
    """Return the last ``depth`` bytes of the context."""
    return F.col("context").bitwiseAND((1 << 8 * depth) - 1)


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, one per bit of its last byte.

    ``decision`` holds the preceding bits of that byte, prefixed with a sentinel 1 bit.
    """
    return ngrams.withColumn("left", F.expr("explode(sequence(0, 7))")).selectExpr(
        "term",
        "count",
        "trained",
        "shiftright(term, 8) AS context",
        "int(shiftright(term & 255 | 256, left + 1)) AS decision",
        "getbit(term, left) = 1 AS bit",
    )


def _compute_weighted_levels(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes at each depth, root first.

    ``trust`` is the posterior weight of a node's own KT estimate.
    """
    leaves = decisions.groupBy(*_NODE_KEY).agg(
        F.expr("sum(if(bit, 0, trained)) AS zeros"),
        F.expr("sum(if(bit, trained, 0)) AS ones"),
    )
    levels = [
        materialize(
            leaves.withColumns({"weighted": _kt_log_probability(), "trust": F.lit(1.0)})
        )
    ]
    for parent_depth in reversed(range(depth)):
        parents = (
            levels[0]
            .groupBy(_context_suffix(parent_depth).alias("context"), "decision")
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("weighted").alias("split"),
            )
        )
        weighted_parents = parents.withColumn("own", _kt_log_probability()).selectExpr(
            *_NODE_KEY,
            "zeros",
            "ones",
            "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS weighted",
            "1 / (1 + exp(split - own)) AS trust",
        )
        levels.insert(0, materialize(weighted_parents))
    return levels


def ngram_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return the code length in ``bits`` of each n-gram's last byte, given its context.

    ``ngrams`` holds counts of ``byte_ngram_splitter`` terms. The model is fitted to the ``trained``
    counts and not updated while scoring. Nodes unseen in training predict 1/2, so every byte has a
    nonzero probability and the probabilities for each context sum to 1.
    """
    decisions = _explode_bit_decisions(ngrams)
    mixture = None
    for level, nodes in enumerate(_compute_weighted_levels(decisions, depth)):
        # ``zero`` and ``one`` accumulate the ancestors' weighted predictions; ``open`` is the
        # remaining mixture weight.
        if mixture is None:
            with_parent_state = nodes.withColumns(
                {"zero": F.lit(0.0), "one": F.lit(0.0), "open": F.lit(1.0)}
            )
        else:
            parents = mixture.withColumnRenamed("context", "parent")
            children = nodes.withColumn("parent", _context_suffix(level - 1))
            with_parent_state = children.join(parents, ["parent", "decision"])
        mixture = with_parent_state.selectExpr(
            *_NODE_KEY,
            "zero + open * trust * (zeros + 0.5D) / (zeros + ones + 1) AS zero",
            "one + open * trust * (ones + 0.5D) / (zeros + ones + 1) AS one",
            "open * (1 - trust) AS open",
        )
    by_ngram = decisions.join(mixture, _NODE_KEY).groupBy("term", "count")
    return materialize(by_ngram.agg(F.expr("sum(-log2(if(bit, one, zero))) AS bits")))
