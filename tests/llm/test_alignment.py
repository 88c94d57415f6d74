import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from seatcast.llm import queries, recipe
from seatcast.llm.alignment import (
    ChunkingConfig,
    align_tokens,
    split_into_chunks,
    build_fragments,
)
from seatcast.llm.fragments import EMPTY, START
from seatcast.llm.token_links import LINK_SUMMARY, LinkCounts
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    load_published_ranks,
    with_conflicting_columns,
)


class ReferenceAligner:
    """Aligns tokens by encoding the whole text with each tokenizer library, without chunking.

    Tokenizer A's token bytes come from its published rank file.
    """

    def __init__(self):
        a_path, b_path = (
            os.path.join(os.environ["TOKENIZER_DIR"], name)
            for name in recipe.ALIGNED_VOCABULARIES
        )
        self.a = tokenizers.Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.a_bytes = {
            rank: token
            for token, rank in load_published_ranks("byte_bpe_50k.tiktoken").items()
        }

    def b_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        if self.b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        ids = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(
            text
        )
        token_bytes = [self.a_bytes[token_id] for token_id in ids[0]], list(
            map(self.b_bytes, ids[1])
        )
        if any(b"".join(pieces) != f" {text}".encode() for pieces in token_bytes):
            return []
        a_by_end, b_by_end = (
            dict(zip(accumulate(map(len, pieces)), token_ids))
            for pieces, token_ids in zip(token_bytes, ids)
        )
        groups = [([], [])]
        for end in sorted(a_by_end | b_by_end):
            for tokens, id_by_end in zip(groups[-1], (a_by_end, b_by_end)):
                tokens += [id_by_end[end]] if end in id_by_end else []
            if end in a_by_end and end in b_by_end:
                groups.append(([], []))
        return groups[:-1]


@pytest.fixture(scope="module")
def plain() -> ReferenceAligner:
    return ReferenceAligner()


@pytest.fixture(scope="module")
def pair():
    return recipe.load_aligned_tokenizers()


def group_token_ids(
    a_ids, b_ids, a_sizes, b_sizes
) -> list[tuple[list[int], list[int]]]:
    assert (sum(a_sizes), sum(b_sizes)) == (len(a_ids), len(b_ids))
    a_iter, b_iter = iter(a_ids), iter(b_ids)
    sizes = zip(a_sizes, b_sizes, strict=True)
    return [
        ([next(a_iter) for _ in range(m)], [next(b_iter) for _ in range(n)])
        for m, n in sizes
    ]


TEXT_FRAGMENTS = [
    *" \n\t\x00\x85\xa0a1.'😀é新ﬁ",
    "'s",
    "the",
    "  ",
    "tokenization",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1).map("".join) | st.text(
    min_size=1
)


@settings(max_examples=400, deadline=None)
@given(TEXTS, st.integers(1, 16), st.randoms())
def test_fragment_merge_is_associative_and_matches_reference(
    pair, plain, text, chunk_bytes, rng
):
    chunks = [
        chunk._asdict() for chunk in split_into_chunks(f" {text}".encode(), chunk_bytes)
    ]
    fragments = [START, *build_fragments(pa.RecordBatch.from_pylist(chunks), pair)]
    fragments.insert(rng.randint(0, len(fragments)), EMPTY)
    while len(fragments) > 1:
        i = rng.randrange(len(fragments) - 1)
        fragments[i : i + 2] = [fragments[i] + fragments[i + 1]]
    [merged] = fragments
    assert group_token_ids(
        merged.a_ids, merged.b_ids, *merged.groups.T
    ) == plain.groups(text)


def test_chunks_are_fixed_byte_ranges_that_can_split_groups(pair):
    chunks = split_into_chunks(f" {generate_text(3, 400)}".encode(), 50)
    assert {chunk.end - chunk.start for chunk in chunks[:-1]} == {50}
    fragments = build_fragments(
        pa.RecordBatch.from_pylist([c._asdict() for c in chunks]), pair
    )
    assert sum(fragment.suffix.any() for fragment in fragments) >= 3


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(chunk_bytes=40, fan_in=6)]
)
def test_edge_case_rows_match_reference_at_any_merge_tree_depth(
    spark, pair, plain, chunking
):
    rows = [
        *make_edge_case_rows(),
        (20, f"{generate_text(20)} ▁ {generate_text(21)}"),
        (21, "x" * 300 + " " * 300 + "y "),
    ]
    actual = align_tokens(
        with_conflicting_columns(make_documents(spark, rows)), pair, chunking
    ).collect()
    expected = [(row[0], row[0] != 20, plain.groups(row[1])) for row in rows]
    assert_same_rows(
        [(*row[:2], group_token_ids(*row[2:])) for row in actual], expected
    )


def test_tied_pairs_are_all_flagged_as_best(spark):
    ids = {"a_ids": [[1, 2, 3], [1, 3, 4]], "b_ids": [[7, 7], [7, 7, 9, 7]]}
    sizes = {"a_sizes": [[1, 2], [1, 1, 1]], "b_sizes": [[1, 1], [1, 1, 2]]}
    summary = LINK_SUMMARY.of(pa.record_batch({"doc_id": [8, 9]} | ids | sizes))
    links = LinkCounts(spark.createDataFrame(pa.table(summary)))
    assert_same_rows(
        links.pairs(), [(1, 7, 2, True), (3, 7, 2, True), (4, 7, 1, False)]
    )
    expected = [(8, 3, 2, 2, 2, 2, 4), (9, 3, 4, 3, 3, 2, 5)]
    assert_same_rows(links.by_document().drop("digest"), expected)


def test_token_alignment_query_matches_reference_counts(
    spark, tiny_dir, tmp_path, plain
):
    source_rows = recipe.read_table(spark, tiny_dir, "documents").collect()
    texts = [row[1] for row in (*source_rows, *make_edge_case_rows())] + ["a ▁ b"]
    random.Random(0).shuffle(texts)
    make_documents_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    aligned = list(map(plain.groups, texts))
    pair_counts = Counter((a[-1], b[-1]) for groups in aligned for a, b in groups)
    max_count_by_b = {b: count for (_, b), count in reversed(pair_counts.most_common())}
    expected = []
    for doc_id, groups in enumerate(aligned):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        links = [(pair_counts[a[-1], b[-1]], max_count_by_b[b[-1]]) for a, b in groups]
        link_stats = sum(count == max_count for count, max_count in links), sum(
            count for count, _ in links
        )
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, *token_counts, len(groups), len(links), *link_stats, digest)
        )
    assert_same_rows(queries.token_alignment(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("texts", [[], [None]])
def test_corpus_without_tokens_has_no_links(spark, tmp_path, texts):
    make_documents_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.token_alignment(spark, str(tmp_path)), [(*[0] * 7, "")] * len(texts)
    )
