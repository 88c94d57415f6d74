"""Small test corpora. All texts, names and numbers in this directory are synthetic."""

import base64
import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "group",
    "range",
    "path",
    "rank",
    "count",
    "first",
    "score",
    "a.b c",
)


def generate_text(seed: int, num_words: int = 120, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "ré", "sa", "ti", "vo", "zu"]

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(
            syllables[int(digit)] for digit in str(rng.randrange(10, vocabulary))
        )

    return " ".join(random_word() for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, and duplicate texts/IDs/rows."""
    return [
        (1, generate_text(1), "en", "web"),
        (2, None, "en", "web"),
        (3, "", None, "web"),
        (4, " \t\n\x0b\x0c\r", "de", None),
        (None, generate_text(5), None, None),
        (6, generate_text(1), "en", "news"),
        (7, generate_text(7), "fr", "news"),
        (7, generate_text(7), "fr", "news"),
        (7, generate_text(8), "fr", "news"),
        (8, generate_text(9, 30_000), "en", "web"),
        (9, "Größe ÉTÉ\u00a0naïve 😀 İ\x00", "de", "web"),
        (-10, "One", "en", "web"),
    ]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    return spark.createDataFrame(
        [(*row, "en", "web")[:4] for row in rows], SCHEMA
    ).coalesce(2)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("theirs") for name in CONFLICTING_COLUMNS}
    return docs.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("kind"), F.lit("made up"))}
    )


def find_python_operators(df: DataFrame) -> list[str]:
    """Return the keywords in the physical plan that indicate Python running on executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [keyword for keyword in ("Python", "Pandas", "Arrow") if keyword in plan]


def load_published_ranks(filename: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
