"""Named queries that run each corpus operator with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm import recipe, toxicity
from seatcast.llm.alignment import align_tokens
from seatcast.llm.decontamination import benchmark_overlap
from seatcast.llm.licence_texts import TEMPLATES
from seatcast.llm.licences import scan_licences
from seatcast.llm.pii import detect_pii
from seatcast.llm.quality import apply_quality_rules
from seatcast.llm.recipe import read_table
from seatcast.llm.scoring import score_documents
from seatcast.llm.sharding import interleave_into_shards
from seatcast.llm.simhash import near_duplicate_groups
from seatcast.llm.token_counts import scan_documents
from seatcast.llm.token_links import LINK_SUMMARY, LinkCounts
from seatcast.llm.training_order import read_training_order, write_training_order
from seatcast.session import new_work_dir

# PII types detected by format alone, without a keyword or URL scheme.
BASE_PII_TYPES = ("email", "ip", "card", "phone")

# Licence names for which every mention is counted, even within a longer name or a notice.
BASE_LICENCE_NAMES = ("MIT License", "Apache License", "General Public License")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the base PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return detect_pii(docs).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def training_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as shuffled token shards, then read them back as one row per slot."""
    shard_dir = output_dir or new_work_dir(spark, "training-order")
    tokenizer = recipe.load_tokenizer(spark, tokenizer_dir)
    write_training_order(spark, f"{data_dir}/documents.parquet", shard_dir, tokenizer)
    slots_df = read_training_order(spark, shard_dir)
    return slots_df.withColumn("tokens_crc32", F.crc32("tokens")).drop("tokens")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, stratified by source with equal rows per shard."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    digests_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return interleave_into_shards(digests_df, recipe.SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on an 80% split of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, ~recipe.is_language_model_holdout())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and rule results; ``base_failed`` flags short or repetitive text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and its highest item coverage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return (
        benchmark_overlap(docs, benchmark)
        .withColumn("n_tiles", F.size("tiles"))
        .drop("tiles")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled for the target mixture, one row per document and epoch."""
    sampled_df = recipe.mixed(read_table(spark, data_dir, "documents"))
    domain = recipe.domain().alias("domain")
    return sampled_df.select("doc_id", domain, "lang", "source", "epoch", "n_tokens")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and prediction at the production threshold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = recipe.fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).select(
        "doc_id",
        recipe.is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def token_counts(
    spark: SparkSession, token_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List the documents in a directory of flat token ID files, with their file names.

    The files must use the production vocabulary. Null or empty text is stored as just a separator,
    so it has 0 tokens. Duplicate documents are listed separately, regardless of length. Only
    ``.bin`` files are read; if there are none, the result is empty.
    """
    tokenizer = recipe.load_tokenizer(spark, tokenizer_dir)
    docs = scan_documents(spark, token_dir, tokenizer.separator, tokenizer.dtype)
    return docs.withColumn("file", F.substring_index("file", "/", -1))


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize how each document's two tokenizations align, with corpus-wide link frequencies."""
    docs = read_table(spark, data_dir, "documents")
    links = align_tokens(
        docs, recipe.load_aligned_tokenizers(tokenizer_dir), summary=LINK_SUMMARY
    )
    metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return (
        LinkCounts(links)
        .by_document()
        .selectExpr("doc_id", *metric_cols, "digest AS groups_sha256")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and where it mentions the three most common by name."""
    template_ids = [
        i for i, template in enumerate(TEMPLATES) if template.text in BASE_LICENCE_NAMES
    ]
    scanned_df = scan_licences(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    mentions = F.filter("spans", lambda span: span["template"].isin(template_ids))
    return scanned_df.withColumn("base", mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
        "score",
    )
