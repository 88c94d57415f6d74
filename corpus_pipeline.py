"""Build training shards from raw documents, checkpointing each stage to Parquet.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the input schema,
regardless of column names. Text is never truncated, null text is treated as empty, and an empty
input produces an empty output.

The pipeline does not filter on quality or redact PII. If a corpus needs either, apply
``apply_quality_rules`` and ``redact_pii`` to the documents first.
"""

import argparse
import functools
import hashlib
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm import provenance, recipe
from seatcast.llm.decontamination import drop_contaminated
from seatcast.llm.sharding import interleave_into_shards
from seatcast.llm.simhash import drop_near_duplicates
from seatcast.session import get_session, new_work_dir
from seatcast.sources import files


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled ones. No-op without labels.

    Predictions depend only on the text, so duplicates are kept or dropped together. Empty text has
    no toxic features.
    """
    return recipe.fit_toxicity_model(
        docs, recipe.read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id.

    Identical rows are deduplicated too. Null ids sort last, and all texts with no words form one
    group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    Each row is checked independently, even if its id is null or duplicated. Empty texts are kept.
    """
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match the target mixture weights.

    A null source is treated as web, and a null language falls in the small share for other
    languages. Duplicate rows are sampled together, and empty text counts as one token.
    """
    packed_df = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    return recipe.mixed(packed_df).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` so each shard matches the source mix and duplicates are spread out.

    Every row is assigned, and null is treated as its own source. Existing columns with those names
    are overwritten. Output is sorted by shard and slot, so the files can be read sequentially.
    """
    return interleave_into_shards(docs, recipe.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the sharded corpus from the ``documents`` table in ``sf_dir``.

    Each stage is checkpointed under its name in ``output_dir`` (default: a new shared directory)
    with a fingerprint of its lineage: the input files, the operators and their settings, and the
    stages up to and including it. Rerunning with the same directory reuses completed stages whose
    fingerprint is unchanged and recomputes the rest.
    """
    checkpoint_dir = output_dir or new_work_dir(spark, "corpus")
    docs = recipe.read_table(spark, sf_dir, "documents")
    input_paths = [
        f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    fingerprint = (
        provenance.fingerprint_files(spark, input_paths)
        + provenance.fingerprint_operators()
    )
    resuming = True
    for name, stage in STAGES:
        checkpoint_path = f"{checkpoint_dir}/{name}"
        fingerprint = hashlib.sha256(
            (fingerprint + inspect.getsource(stage)).encode()
        ).hexdigest()
        files.recover(spark, checkpoint_path)
        markers = ("_SUCCESS", f"_origin-{fingerprint}")
        resuming = resuming and all(
            files.exists(spark, f"{checkpoint_path}/{marker}") for marker in markers
        )
        if not resuming:
            with files.publishing(spark, checkpoint_path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
                files.write_text(spark, f"{staging_path}/{markers[1]}", sf_dir)
        docs = spark.read.parquet(checkpoint_path)
    return docs


def funnel(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Count rows per source in the input ``documents`` and after each stage of a completed run."""
    tables = {"documents": recipe.read_table(spark, sf_dir, "documents")}
    tables |= {name: spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES}
    stage_dfs = (
        docs.select("source", F.lit(name).alias("stage"))
        for name, docs in tables.items()
    )
    counts = (F.count_if(F.col("stage") == name).alias(name) for name in tables)
    return functools.reduce(DataFrame.union, stage_dfs).groupBy("source").agg(*counts)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder of the stages; a rerun resumes"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    run(spark, options.data, options.output)
    report_path = f"{options.output}/funnel"
    with files.publishing(spark, report_path) as staging_path:
        funnel(spark, options.data, options.output).write.parquet(staging_path)
    spark.read.parquet(report_path).orderBy(F.desc("documents"), "source").show()


if __name__ == "__main__":
    main()
