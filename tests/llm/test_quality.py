import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seatcast.llm import queries
from seatcast.llm.quality import QualityRule, apply_quality_rules
from seatcast.llm.recipe import read_table
from tests.llm.corpus import (
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    find_python_operators,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "\n",
        " ",
        "\r\n",
        "#|",
        "é😀 ",
        "A ",
        "\u00a0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [text for _, text, *_ in make_edge_case_rows()] + [
        "x " * 50_000,
        "x\n" * 50_000,
    ]
    for row in apply_quality_rules(make_documents_from_texts(spark, texts)).collect():
        assert tuple(
            row[name] for name in BASE_COUNT_COLUMNS
        ) == reference_quality_counts(row.text)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 300_000
    hash_expr = "xxhash64(string(id), string(id + 1), string(id + 2)) & 4294967295"
    assert (
        spark.range(n_words - 2).selectExpr(hash_expr).distinct().count() < n_words - 2
    )
    text = " ".join(map(str, range(n_words)))
    result_df = apply_quality_rules(
        make_documents_from_texts(spark, [text, f"{text} 7 8 9"])
    ).orderBy("doc_id")
    assert [row[0] for row in result_df.select("n_repeat_words").collect()] == [0, 6]


def test_each_rule_rejects_only_its_target_defect(spark):
    lines = [generate_text(seed, 12) for seed in range(10)]
    words = generate_text(0).split()
    cases = {
        "\n".join(lines): [],
        generate_text(0, 50): [],
        generate_text(0, 49): ["n_words"],
        f"{generate_text(0)} {'x' * 2000}": ["mean_word_length"],
        " | ".join(words): ["symbols_per_word"],
        f"{generate_text(0)} {'!' * 40}": ["exclamations_per_word"],
        " ".join(word for word in words if len(word) > 3): ["stop_word_ratio"],
        "\n".join([generate_text(0), *["Menu"] * 5]): ["duplicate_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "...\n".join(lines): ["ellipsis_line_ratio"],
        f"{generate_text(0)} {generate_text(0)}": ["repeated_word_ratio"],
    }
    for row in apply_quality_rules(
        make_documents_from_texts(spark, list(cases))
    ).collect():
        assert (row.failed_rules, row.kept) == (cases[row.text], not cases[row.text])


def test_supports_custom_rules(odd, empty):
    result_df = apply_quality_rules(
        odd.withColumn("kept", F.lit("theirs")), [QualityRule("n_words", 1, 1)]
    )
    assert [row.doc_id for row in result_df.where("kept").collect()] == [-10]
    assert result_df.columns[: len(odd.columns)] == odd.columns
    assert apply_quality_rules(odd, []).where("kept").count() == len(
        make_edge_case_rows()
    )
    assert apply_quality_rules(empty).isEmpty()
    with pytest.raises(ValueError, match="n_verbs"):
        apply_quality_rules(odd, [QualityRule("n_verbs", 1)])


def test_query_classifies_quality_without_python_udfs_or_shuffles(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not find_python_operators(result_df) and "Exchange" not in plan
    # Trigrams are sorted once by hash, then the candidate repeats once by text.
    assert plan.count("sort_array") == 2
    labeled_pdf = result_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert not (labeled_pdf.kept & labeled_pdf.base_failed).any()
    pass_rates = labeled_pdf[~labeled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
