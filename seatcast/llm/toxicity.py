"""Toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.batches import sanitize_text
from seatcast.llm.calibrated_trees import CalibratedTrees
from seatcast.llm.lexicon import FEATURES, FOLDS, Lexicon
from seatcast.llm.rows import pack_row, unpack_row
from seatcast.models.growth import BoostingSettings
from seatcast.operators.shards import as_matrix
from seatcast.session import materialize

THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for fitting on a seeded sample of at most ``max_examples`` labeled documents.

    Only the dense features, about 150 bytes per document, are collected to the driver. The lexicon
    keeps every qualifying term; ``head_terms`` of them are broadcast, and the rest are joined.
    """

    max_examples: int = 40_000
    head_terms: int = 1 << 18
    trees: int = 20
    depth: int = 3
    rate: float = 0.3
    seed: int = 0

    def boosting(self) -> BoostingSettings:
        return BoostingSettings(
            n_rounds=self.trees,
            learning_rate=self.rate,
            num_leaves=1 << self.depth,
            max_depth=self.depth,
            min_leaf_rows=3,
            lambda_l2=1.0,
            feature_fraction=1 / 3,
            max_bins=128,
            seed=self.seed,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Unless trained on both classes, it has no trees and predicts the base rate."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: Broadcast | None = None

    def _scored(self, docs_df: DataFrame) -> DataFrame:
        """Return packed rows with their score. No shuffle is needed if all terms are broadcast."""
        if (trees := self.trees) is None:
            return pack_row(docs_df, score=F.lit(self.base_rate))

        def predict_probability(features: pa.Array) -> pa.Array:
            return pa.array(trees.value.probability(as_matrix(features, len(FEATURES))))

        packed_df = self.lexicon.with_rare_terms(pack_row(docs_df, text=F.col("text")))
        return packed_df.withColumn(
            "score", self.lexicon.over_features(predict_probability, "double")
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row is toxic.

        The score depends only on the full text, so identical texts and duplicate rows get the same
        score. A null or empty text is scored with all features set to 0. Empty input gives an empty
        result. Other columns are passed through, but an existing ``score`` column is replaced.
        """
        return unpack_row(self._scored(docs_df), "score")

    def drop_toxic(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return unpack_row(self._scored(docs_df).filter(F.col("score") < threshold))


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample labeled documents, deduplicated by text to prevent label leakage between copies."""
    labels_by_doc = labels_df.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels_df = labels_by_doc.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("label")
    )
    matched_df = materialize(
        doc_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # The filter keeps roughly the target number of rows, and the limit enforces the upper bound.
    bucket = F.pmod(
        F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(max(matched_df.count(), 1))
    )
    max_examples = settings.max_examples
    sampled_df = (
        matched_df.filter(bucket < max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    deduplicated_df = texts_df.groupBy("text").agg(F.max("label").alias("label"))
    hashed_df = deduplicated_df.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "text")
    )
    return materialize(
        hashed_df.withColumn("fold", F.pmod("draw", F.lit(FOLDS)).cast("int"))
    )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Fit a lexicon, trees and their calibration from ``labels_df`` (``doc_id``, ``toxic``).

    Labels that are null or match no document are ignored. A document or text with conflicting
    labels is treated as toxic.
    """
    examples_df = _sample_training_examples(docs_df, labels_df, settings)
    base_rate = examples_df.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    lexicon = Lexicon(examples_df, base_rate, settings.head_terms)
    features_col = lexicon.over_features(
        lambda features: features, "array<double>", F.col("fold")
    )
    features_df = lexicon.with_rare_terms(examples_df).select(
        "draw", "label", "fold", features_col.alias("features")
    )
    sample = features_df.orderBy("draw").limit(settings.max_examples).toArrow()
    feature_matrix = as_matrix(sample["features"], len(FEATURES))
    labels_and_folds = (sample[name].to_numpy() for name in ("label", "fold"))
    trees = CalibratedTrees(feature_matrix, *labels_and_folds, settings.boosting())
    return ToxicityModel(
        base_rate, lexicon, docs_df.sparkSession.sparkContext.broadcast(trees)
    )
