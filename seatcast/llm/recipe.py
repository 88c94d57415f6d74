"""Production settings shared by the named queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.byte_tokenizers import (
    ByteLevelBpe,
    SentencePieceTokenizer,
    TokenizerPair,
)
from seatcast.llm.mixing import MixtureLevel, mix_to_budget
from seatcast.llm.tokenizer import Tokenizer
from seatcast.llm.toxicity import ToxicityModel, fit_toxicity

SHARDS = 8
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.25, "news": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.01
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _id_checksum_mod_equals(remainder: int, modulus: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % modulus).eqNullSafe(remainder)


def is_language_model_holdout() -> Column:
    return _id_checksum_mod_equals(1, 5)


def is_toxicity_holdout() -> Column:
    return _id_checksum_mod_equals(2, 4)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier, holding out 25% of the labels for evaluation."""
    return fit_toxicity(docs, labels.filter(~is_toxicity_holdout()))


def domain() -> Column:
    cases = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def mixed(docs: DataFrame) -> DataFrame:
    """Resample ``docs`` to the target weights, using their total token count as the budget.

    Sources within the same domain and language are weighted equally.
    """
    levels = [
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return mix_to_budget(docs, levels, max_epochs=MAX_EPOCHS)


def _vocabulary_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_aligned_tokenizers(folder: str | None = None) -> TokenizerPair:
    """Load the two tokenizers to align from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    bpe_path, sentencepiece_path = (
        _vocabulary_path(name, folder) for name in ALIGNED_VOCABULARIES
    )
    return TokenizerPair(
        ByteLevelBpe(bpe_path), SentencePieceTokenizer(sentencepiece_path)
    )


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Load the production tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(spark, _vocabulary_path(VOCABULARY, folder))
