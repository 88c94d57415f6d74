"""Tests for licence scanning. The authors and projects in these notices are fictional."""

import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatcast.llm import licences, queries
from seatcast.llm.licence_texts import TEMPLATES, Template
from seatcast.llm.licences import (
    ChainingConfig,
    LicenceScanner,
    read_templates,
    scan_licences,
)
from seatcast.llm.recipe import read_table
from seatcast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
)

NOTICES = {
    template.label: template.text for template in TEMPLATES if template.min_coverage < 1
}
PHRASE_TO_LICENCE = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
SCANNER = LicenceScanner()


def extract_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_mentions(words: list[str]) -> list[tuple[int, str]]:
    ngrams = {
        (pos, " ".join(words[pos : pos + n]))
        for n in (2, 3)
        for pos in range(len(words))
    }
    return sorted(
        (pos, PHRASE_TO_LICENCE[phrase])
        for pos, phrase in ngrams
        if phrase in PHRASE_TO_LICENCE
    )


def scan_spans(text: str, scanner: LicenceScanner = SCANNER) -> list:
    return [span for span in scanner.scan(pa.array([text]))[1][0] if not span.outdone]


TOKEN_LISTS = st.lists(st.integers(0, 2), min_size=1, max_size=14)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(TOKEN_LISTS, st.integers(1, 4)), min_size=1, max_size=4),
    TOKEN_LISTS,
)
def test_suffix_automaton_matches_brute_force(patterns, text):
    sequences, min_lengths = zip(*patterns)
    expected, statistics = [], [0] * len(text)
    for index, sequence in enumerate(sequences):
        for end in range(1, len(sequence) + 1):
            for text_end in range(1, len(text) + 1):
                lengths = range(min(end, text_end) + 1)
                n = max(
                    n
                    for n in lengths
                    if sequence[end - n : end] == text[text_end - n : text_end]
                )
                statistics[text_end - 1] = max(statistics[text_end - 1], n)
                can_extend = text_end < len(text) and sequence[end : end + 1] == [
                    text[text_end]
                ]
                expected += [(index, end, text_end, n)] * (
                    n >= min_lengths[index] and not can_extend
                )
    automaton = SuffixAutomaton(sequences, min_lengths)
    assert [length for _, length in automaton.matching_statistics(text)] == statistics
    assert sorted(automaton.maximal_matches(text)) == sorted(expected)


WORDS = [
    "MIT",
    "mit",
    "License",
    "apache",
    "General",
    "public",
    "Lesser",
    "GNU",
    "the",
    "é",
    "2",
]
PHRASE_FRAGMENT_LISTS = st.lists(
    st.sampled_from([*WORDS, *PHRASE_TO_LICENCE, *" " * 6, *"-_\n\x00 K"])
)


@settings(max_examples=500, deadline=None)
@given(st.lists(PHRASE_FRAGMENT_LISTS.map("".join), min_size=1, max_size=4))
def test_finds_all_licence_names_without_crossing_text_boundaries(texts):
    for text, n_words, spans in zip(texts, *SCANNER.scan(pa.array(texts))):
        name_spans = [
            s for s in spans if TEMPLATES[s.template].text in queries.BASE_LICENCE_NAMES
        ]
        assert n_words == len(extract_words(text))
        assert [(span.start, span.label) for span in name_spans] == find_mentions(
            extract_words(text)
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text(), PHRASE_FRAGMENT_LISTS.map("".join)).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_span_char_offsets_match_word_boundaries(texts):
    for text, spans in zip(texts, SCANNER.scan(pa.array(texts))[1]):
        words = list(re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))
        expected = [
            (words[span.start].start(), words[span.end - 1].end()) for span in spans
        ]
        assert [(span.char_start, span.char_end) for span in spans] == expected


def test_char_offsets_extract_notice_from_unicode_text(spark):
    notice = (
        NOTICES["isc"].replace("any purpose", "any purpose of Zoë's").removesuffix(".")
    )
    docs = make_documents_from_texts(spark, [f"😀 新 /* {notice}. */ x"])
    spans_df = scan_licences(docs).selectExpr("text", "inline(spans)")
    extracted_df = spans_df.selectExpr(
        "substr(text, char_start + 1, char_end - char_start)"
    )
    assert extracted_df.collect() == [(notice,)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.label)
def test_each_template_is_uniquely_identified(template):
    [span] = scan_spans(
        f"{generate_text(1, 30)} x\n/* {template.text.upper()} */ x {generate_text(2, 30)}"
    )
    n_words = len(extract_words(template.text))
    assert (span.label, span.start, span.end, span.coverage) == (
        template.label,
        31,
        31 + n_words,
        1,
    )


@pytest.mark.parametrize("label", NOTICES)
def test_detects_notice_with_inserted_and_deleted_words(label):
    words = extract_words(NOTICES[label])
    edited = [*words[:8], "by", "jo", "example", "2031", *words[8:-12], *words[-6:]]
    [span] = scan_spans(" ".join(edited))
    assert (span.label, span.start, span.end) == (label, 0, len(edited))
    assert span.covered == len(words) - 6 and 0.7 < span.score < span.coverage < 1


def test_chaining_respects_order_and_max_gap_without_double_counting():
    scanner = LicenceScanner(
        [Template("own", "a b c d e f g h i j k l", 0.6)], ChainingConfig(3, 5)
    )

    def find_chains(text: str) -> list[tuple]:
        return [
            (span.start, span.end, span.covered)
            for span in scan_spans(" ".join(text), scanner)
        ]

    assert find_chains("abcdxxxxxijkl") == [(0, 13, 8)]
    assert (
        find_chains("abcdxxxxxxijkl")
        == find_chains("ijklabcd")
        == find_chains("abcd" * 5)
        == []
    )
    assert find_chains("abcdefxdefghi") == [(0, 13, 9)]
    assert find_chains("abxdexghxjk") == []
    assert find_chains("abcdefghabcdefghijkl") == [(0, 8, 8), (8, 20, 12)]


@settings(max_examples=300, deadline=None)
@given(TOKEN_LISTS, st.lists(st.integers(0, 3), max_size=40), st.integers(0, 4))
def test_chain_coverage_matches_brute_force(template, text, max_gap):
    matches = list(SuffixAutomaton([template], [2]).maximal_matches(text))
    best_covered = []
    for match in matches:
        candidates = [match.length]
        for previous, covered in zip(matches, best_covered):
            advance = match.text_end - previous.text_end
            added = min(match.length, advance, match.end - previous.end)
            candidates += [covered + added] * (added > 0 and advance - added <= max_gap)
        best_covered.append(max(candidates))
    assert (
        not matches
        or [chain.covered for chain in licences._chain_matches(matches, max_gap)]
        == best_covered
    )


def test_distinguishes_versions_of_full_licences_loaded_from_directory(spark, tmp_path):
    v1_words = random.Random(0).choices([f"term{n}" for n in range(12)], k=5_000)
    v2_words = [*v1_words[:2_000], *["amended"] * 30, *v1_words[2_100:]]
    for name, words in {
        "Own-1.txt": v1_words,
        "Own-2.txt": v2_words,
        "index.html": v1_words,
    }.items():
        (tmp_path / name).write_text(" ".join(words), "utf-8-sig")
    templates = read_templates(spark, str(tmp_path))
    assert [template.label for template in templates] == ["own-1", "own-2"]

    edited_v2 = [*v2_words[:500], "jo", "example", *v2_words[500:4_500]]
    docs = make_documents_from_texts(
        spark,
        [" ".join(words) for words in (v1_words, v2_words, edited_v2, v1_words[:900])],
    )
    rows = scan_licences(docs, [*TEMPLATES, *templates]).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == [["own-1"], ["own-2"], ["own-2"], []]
    assert [span.covered for span in rows[2].spans if not span.outdone] == [4_500]


def test_rejects_templates_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(licences, "MAX_TEMPLATE_BYTES", 100)
    for name in "ab":
        (tmp_path / f"{name}.txt").write_text("some terms " * 6)
    with pytest.raises(ValueError, match="exceed 100 bytes"):
        read_templates(spark, str(tmp_path))
    with pytest.raises(ValueError, match="exceed 100 bytes"):
        LicenceScanner()


def test_preserves_edge_case_columns_and_scans_long_text_fully(spark, odd, empty):
    scanned_df = scan_licences(odd)
    passthrough_columns = [name for name in odd.columns if name != "score"]
    assert scanned_df.columns == [
        *passthrough_columns,
        "n_words",
        "spans",
        "labels",
        "score",
    ]
    expected = [
        (len(extract_words(row[1])), [], [], 0) for row in make_edge_case_rows()
    ]
    assert [row[-4:] for row in scanned_df.collect()] == expected
    assert scan_licences(empty).isEmpty()

    long_text = (
        "MIT License " * 20_000 + generate_text(3, 200_000) + " " + NOTICES["lgpl"]
    )
    [row] = scan_licences(make_documents_from_texts(spark, [long_text])).collect()
    assert (
        row.labels == ["lgpl", "mit"]
        and sum(not s.outdone for s in row.spans) == 20_001
    )


def test_query_counts_name_mentions_and_adds_extended_labels(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.licence_scan(spark, data_dir).collect()
    assert len(rows) == len(texts) and any("cc-by-nc" in row.labels for row in rows)
    for row in rows:
        words = extract_words(texts[row.doc_id])
        mentions = dict(find_mentions(words))
        base_labels = sorted(set(mentions.values()))
        labels = sorted(
            base_labels + ["cc-by-nc"] * ("cc by nc 4 0" in " ".join(words))
        )
        mention_bounds = min(mentions, default=None), max(mentions, default=None)
        assert row[1:7] == (
            len(words),
            len(mentions),
            *mention_bounds,
            ",".join(base_labels),
            ",".join(labels),
        )
        assert 0.5 <= row.score < 1 if labels else row.score == 0
