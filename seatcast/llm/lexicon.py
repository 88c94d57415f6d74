"""Learn a toxicity lexicon from labelled texts and compute dense features from it."""

import functools
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.batches import to_list_array, apply_text_udf, slice_by_bytes
from seatcast.llm.bloom import BloomFilter
from seatcast.llm.words import CodePoints, WordSpans
from seatcast.operators.joins import lookup_join
from seatcast.operators.shards import as_matrix
from seatcast.session import materialize, ship_package

FOLDS = 5

_LEXICON_FEATURES = (
    "strongest",
    "second_strongest",
    "density",
    "density_without_strongest",
    "strong_hits",
    "strong_density",
)
FEATURES = (
    *(f"{unit}_{name}" for unit in ("word", "stem") for name in _LEXICON_FEATURES),
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "disguised_rate",
    "stretched_rate",
    "n_words",
)

_STEM_LENGTH = 5
_STRONG_HIT_THRESHOLD = 0.5
_MIN_WEIGHT = 0.15
_CONFIDENCE_Z = 2.0

# Repeated mentions add evidence, but are capped so that no single text dominates a term's weight.
_MAX_MENTIONS = 3

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_WORDS = (
    "you your yours yourself u ur dich dir dein deine euch tu toi vous tú ti usted"
)
# Leetspeak substitutions used to obfuscate words.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "!": "i",
    "$": "s",
    "@": "a",
}


def _build_ascii_table(values: dict[str, int]) -> np.ndarray:
    table = np.zeros(128, np.uint8)
    table[[ord(char) for char in values]] = list(values.values())
    return table


_LEETSPEAK_TABLE = _build_ascii_table(
    {char: ord(letter) for char, letter in _LEETSPEAK_MAP.items()}
)
_IS_PUNCTUATION = _build_ascii_table(dict.fromkeys(string.punctuation, 1))


@functools.cache
def _second_person_hashes() -> pd.Index:
    return pd.Index(WordSpans(CodePoints(pa.array([_SECOND_PERSON_WORDS]))).hashes())


def _normalize_leetspeak(characters: CodePoints) -> np.ndarray:
    """Replace leetspeak characters between two letters in place and return their positions."""
    letters = characters.letters
    points = characters.points
    symbols = np.flatnonzero((points > ord(" ")) & (points < ord("A")))
    symbols = symbols[_LEETSPEAK_TABLE[points[symbols]] > 0]
    positions = symbols[
        (letters[symbols - 1] >= ord("a")) & (letters[symbols + 1] >= ord("a"))
    ]
    letters[positions] = _LEETSPEAK_TABLE[points[positions]]
    return positions


def _terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and stem hashes. Stems let rare inflections share statistics."""
    return words.hashes().view(np.int64), words.stem_hashes(_STEM_LENGTH).view(np.int64)


def _count_terms_per_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term, count) arrays for each text's distinct terms, ordered by text."""
    characters = CodePoints(texts)
    _normalize_leetspeak(characters)
    words = WordSpans(characters)
    codes, terms = pd.factorize(np.concatenate(_terms(words)))
    pairs, counts = np.unique(
        np.tile(words.owners, 2) << 32 | codes, return_counts=True
    )
    return pairs >> 32, terms[pairs & 0xFFFFFFFF], counts


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            text_idx, terms, counts = _count_terms_per_text(batch["text"][rows])
            cols = {
                name: batch[name][rows].take(text_idx) for name in ("label", "fold")
            }
            yield pa.record_batch(
                {**cols, "term": terms, "n": np.minimum(counts, _MAX_MENTIONS)}
            )


def _term_weight(held_out_fold: int, base_rate: float) -> Column:
    """Return a term's toxicity weight, scaled from 0 at the base rate up to 1.

    Uses the Wilson lower bound on the fraction of its mentions that are in toxic texts. The term
    must occur in at least two toxic texts.
    """
    toxic, mentions, toxic_texts = (
        F.expr(f"sum(if(fold = {held_out_fold}, 0D, {value_expr}))")
        for value_expr in ("n * label", "n", "label")
    )
    z = _CONFIDENCE_Z
    variance = toxic * (mentions - toxic) / F.greatest(mentions, F.lit(1))
    lower_bound = (toxic + z * z / 2 - z * F.sqrt(variance + z * z / 4)) / (
        mentions + z * z
    )
    weight = (lower_bound - base_rate) / (1 - base_rate)
    return F.when((toxic_texts >= 2) & (weight >= _MIN_WEIGHT), weight).otherwise(0.0)


class WeightedTerms:
    """A lexicon subset, built from a ``term`` and ``weights`` table that may have duplicates."""

    def __init__(self, entries: pa.Table):
        self._entries = entries
        terms, first_idx = np.unique(entries["term"].to_numpy(), return_index=True)
        self._terms = pd.Index(terms)
        self._weights = as_matrix(entries["weights"], FOLDS + 1)[first_idx]

    def extended(self, extra_entries: pa.StructArray) -> "WeightedTerms":
        if len(extra_entries) == 0:
            return self
        extra_table = pa.Table.from_struct_array(extra_entries).cast(
            self._entries.schema
        )
        return WeightedTerms(pa.concat_tables([self._entries, extra_table]))

    def _hits(
        self, terms: np.ndarray, words: WordSpans, folds: np.ndarray
    ) -> pd.DataFrame:
        entries = self._terms.get_indexer(terms)
        positions = np.flatnonzero(entries >= 0)
        text_idx = words.owners[positions]
        entries = entries[positions]
        weights = self._weights[entries, folds[text_idx]]
        return pd.DataFrame(
            {"place": positions, "owner": text_idx, "entry": entries, "weight": weights}
        )

    def features(self, texts: pa.Array, folds: pa.Array) -> pa.Array:
        """Compute the ``FEATURES`` of each text using its out-of-fold weights."""
        characters = CodePoints(texts)
        points = characters.points
        letters = characters.letters
        capitals = np.flatnonzero((letters != points) & (letters != 0))
        leetspeak = _normalize_leetspeak(characters)
        non_word = np.flatnonzero((letters == 0) & (points > ord(" ")))
        punctuation = non_word[_IS_PUNCTUATION.take(points[non_word], mode="clip") > 0]
        is_repeat = letters[1:] == letters[:-1]
        elongated = np.flatnonzero(
            is_repeat[1:] & is_repeat[:-1] & (letters[2:] >= ord("a"))
        )

        words = WordSpans(characters)
        n_words = np.maximum(words.counts, 1)
        word_hashes, stem_hashes = _terms(words)
        word_hits, stem_hits = (
            self._hits(terms, words, folds.to_numpy())
            for terms in (word_hashes, stem_hashes)
        )
        pronouns = np.flatnonzero(
            _second_person_hashes().get_indexer(word_hashes.view(np.uint64)) >= 0
        )
        char_positions = (capitals, punctuation, leetspeak, elongated)
        columns = [
            *_compute_lexicon_features(word_hits, n_words),
            *_compute_lexicon_features(stem_hits, n_words),
            np.bincount(words.owners[pronouns], minlength=len(n_words)) / n_words,
            _second_person_proximity(word_hits, pronouns, words),
            *(
                characters.count_by_text(positions) / n_words
                for positions in char_positions
            ),
            words.counts,
        ]
        offsets = np.arange(len(n_words) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, np.column_stack(columns).ravel())


class Lexicon:
    """Words and stems that indicate toxicity, each with a weight from 0 to 1.

    ``examples`` must have ``text``, ``label`` and a ``fold`` less than ``FOLDS``. To avoid target
    leakage, weights are learned once with each fold held out. One more set, at index ``FOLDS``, is
    learned from all folds and used for texts outside the training set.

    The ``head_terms`` most frequent terms are broadcast as ``head``. The rest stay in a DataFrame
    and are joined to the texts that contain them, so ``head_terms`` only affects performance.
    """

    def __init__(self, examples: DataFrame, base_rate: float, head_terms: int):
        ship_package(examples.sparkSession)
        sc = examples.sparkSession.sparkContext
        mentions = examples.select("text", "label", "fold").mapInArrow(
            _extract_mentions, "label int, fold int, term long, n long"
        )
        weights = F.array(*(_term_weight(fold, base_rate) for fold in range(FOLDS + 1)))
        term_stats = mentions.groupBy("term").agg(
            weights.alias("weights"), F.sum("n").alias("n")
        )
        entries = materialize(term_stats.where(F.array_max("weights") > 0))
        head = entries.orderBy(F.desc("n"), "term").limit(head_terms).drop("n")
        head_table, self._rest = head.toArrow(), None
        self.head = sc.broadcast(WeightedTerms(head_table))
        if len(head_table) == head_terms:
            self._rest = materialize(entries.join(head, "term", "left_anti").drop("n"))
            self._in_rest = sc.broadcast(BloomFilter(self._rest.select("term")))

    def with_rare_terms(self, df: DataFrame) -> DataFrame:
        """Add ``rare_terms``, the non-broadcast lexicon entries found in each row's ``text``."""
        if self._rest is None:
            null_terms = F.lit(None).cast(
                "array<struct<term long, weights array<double>>>"
            )
            return df.withColumn("rare_terms", null_terms)
        bloom_filter = self._in_rest

        def find_candidates(texts: pa.Array) -> pa.Array:
            text_idx, terms, _ = _count_terms_per_text(texts)
            is_candidate = bloom_filter.value.may_hold(terms)
            return to_list_array(
                terms[is_candidate], text_idx[is_candidate], len(texts)
            )

        keyed = df.withColumn("text_hash", F.xxhash64("text"))
        terms = F.explode(apply_text_udf(find_candidates, "array<long>")).alias("term")
        candidates = keyed.select("text_hash", terms).distinct()
        matched = lookup_join(candidates, self._rest, ["term"], "inner").groupBy(
            "text_hash"
        )
        by_text = matched.agg(
            F.collect_list(F.struct("term", "weights")).alias("rare_terms")
        )
        return lookup_join(keyed, by_text, ["text_hash"]).drop("text_hash")

    def over_features(
        self,
        func: Callable[[pa.Array], pa.Array],
        return_type: str,
        fold: Column | int = FOLDS,
    ) -> Column:
        """Apply ``func`` to each text's ``FEATURES``. Rows must come from ``with_rare_terms``."""
        head = self.head

        def apply(texts: pa.Array, folds: pa.Array, rare_terms: pa.Array) -> pa.Array:
            return func(
                head.value.extended(rare_terms.flatten()).features(texts, folds)
            )

        return apply_text_udf(apply, return_type, F.lit(fold), F.col("rare_terms"))


def _max_per_text(text_idx: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    maxima = np.zeros(n_texts)
    np.maximum.at(maxima, text_idx, values)
    return maxima


def _compute_lexicon_features(hits: pd.DataFrame, size: np.ndarray) -> list[np.ndarray]:
    """Compute the ``_LEXICON_FEATURES`` for texts whose word counts are given by ``size``.

    A single hit may be noise, so max weight and density are also computed without the top hit.
    """
    ranked = hits.sort_values("weight", ascending=False, kind="stable")
    hit_sets = ranked, ranked[ranked.duplicated("owner")]
    n_strong = np.bincount(
        hits.owner[hits.weight >= _STRONG_HIT_THRESHOLD], minlength=len(size)
    )
    return [
        *(
            _max_per_text(df.owner.values, df.weight.values, len(size))
            for df in hit_sets
        ),
        *(np.bincount(df.owner, df.weight**2, len(size)) / size for df in hit_sets),
        n_strong,
        n_strong / size,
    ]


def _second_person_proximity(
    hits: pd.DataFrame, pronouns: np.ndarray, words: WordSpans
) -> np.ndarray:
    """Return each text's maximum of hit weight divided by distance to a second-person pronoun."""
    positions = hits.place.values
    text_idx = hits.owner.values
    proximity = np.zeros(len(hits))
    for offset in (-1, 0) if len(pronouns) else ():
        nearest = pronouns.take(
            np.searchsorted(pronouns, positions) + offset, mode="clip"
        )
        same_text = words.owners[nearest] == text_idx
        proximity = np.maximum(
            proximity, same_text / np.maximum(np.abs(nearest - positions), 1)
        )
    return _max_per_text(text_idx, proximity * hits.weight.values, len(words.counts))
