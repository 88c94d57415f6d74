"""The tokenizer, training-order shards and the separator scan."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from seatcast.llm import queries, recipe, training_order
from seatcast.llm.feistel import FeistelPermutation
from seatcast.llm.token_counts import scan_documents
from seatcast.llm.tokenizer import SPLIT_PATTERN
from seatcast.llm.training_order import (
    iterate_sequences,
    read_training_order,
    write_training_order,
)
from seatcast.session import get_checkpoint_dir
from tests.llm.corpus import make_edge_case_rows, generate_text, load_published_ranks


@pytest.fixture(scope="module")
def published() -> tiktoken.Encoding:
    ranks = load_published_ranks(recipe.VOCABULARY)
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_stream(
    texts: list, published: tiktoken.Encoding, separator: int
) -> list[int]:
    return [
        i for text in texts for i in (*published.encode_ordinary(text or ""), separator)
    ]


TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003a1.!😀é",
    "'s",
    "the",
    "  ",
    "! !",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_distinct_words_gives_the_tokens_of_the_whole_texts(
    tokenizer, published, texts
):
    [ids] = tokenizer.encode(pa.array(texts))
    assert ids.tolist() == reference_token_stream(texts, published, tokenizer.separator)


def test_white_space_of_any_length_has_its_published_tokens(tokenizer, published):
    lengths = [stride * 4096 + extra for stride in (1, 2) for extra in range(-1, 4)] + [
        300_000
    ]
    runs = [
        (unit * length)[:length]
        for length in lengths
        for unit in (" ", "\n", "\n \u2003")
    ]
    texts = [f"a{run}{end}" for run in runs for end in ("", "b")]
    ids = np.concatenate(list(tokenizer.encode(pa.array(texts))))
    assert ids.tolist() == reference_token_stream(texts, published, tokenizer.separator)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_the_permutation_is_one_to_one_and_invertible(size):
    order = FeistelPermutation(size, key=7)
    numbers = np.arange(size)
    assert sorted(order.forward(numbers)) == numbers.tolist()
    assert order.backward(order.forward(numbers)).tolist() == numbers.tolist()


def test_the_permutation_scatters_by_its_key_at_any_size():
    numbers, size = np.arange(5000), 3 * 10**13
    slots, others = (FeistelPermutation(size, key).forward(numbers) for key in (0, 1))
    assert (
        slots.max() < size
        and (FeistelPermutation(size, 0).backward(slots) == numbers).all()
    )
    assert np.abs(np.corrcoef([numbers, slots, others]) - np.eye(3)).max() < 0.05


def test_shards_hold_the_whole_stream_and_can_be_resumed(
    spark, tmp_path, tokenizer, published, configure
):
    texts = [row[1] for row in make_edge_case_rows()] + [
        generate_text(seed) for seed in range(100, 300)
    ]
    corpus = tmp_path / "corpus"
    corpus.mkdir()
    for name, part in (("a", texts[:3]), ("b", texts[3:])):
        table = pa.table({"text": part, "split": part, "path": [None] * len(part)})
        pq.write_table(table, corpus / f"{name}.parquet", row_group_size=20)

    def write(name: str, key: int = 5):
        output = str(tmp_path / name)
        return write_training_order(
            spark, str(corpus), output, tokenizer, 100, 300, key
        )

    def contents(name: str) -> list[bytes]:
        return [path.read_bytes() for path in sorted((tmp_path / name).glob("*.bin"))]

    layout = write("out put")
    folder = str(tmp_path / "out put")
    stream = reference_token_stream(texts, published, tokenizer.separator)
    padded = stream + [tokenizer.separator] * (-len(stream) % 100)
    shuffled = np.array(list(iterate_sequences(folder)))
    assert (
        shuffled[layout.order.forward(np.arange(len(shuffled)))].ravel().tolist()
        == padded
    )
    assert {len(shard) for shard in contents("out put")[:-1]} == {300 * 100 * 2}
    assert np.array_equal(list(iterate_sequences(folder, 450)), shuffled[450:])

    rows = read_training_order(spark, folder, 450).orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(450, len(shuffled)))
    shards = contents("out put")
    for row in rows:
        assert row.tokens == shards[row.shard][row.byte_offset :][: layout.stride]
        real = np.frombuffer(row.tokens, layout.dtype)[: row.n_tokens].tolist()
        assert real == stream[100 * row.sequence_id : 100 * row.sequence_id + 100]

    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    write("split"), write("rekeyed", key=6)
    assert contents("split") == shards != contents("rekeyed")
    with pytest.raises(FileExistsError):
        write("split")


def test_tokens_that_are_lost_after_counting_are_made_again(
    spark, tiny_dir, monkeypatch
):
    expected = sorted(queries.training_order(spark, tiny_dir).collect())
    count = training_order._in_stream

    def count_and_lose(stretches):
        counted = count(stretches)
        for cached in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached.unpersist(True)
        return counted

    monkeypatch.setattr(training_order, "_in_stream", count_and_lose)
    assert sorted(queries.training_order(spark, tiny_dir).collect()) == expected


def test_five_megabytes_of_one_character_are_written_counted_and_decoded(
    spark, tmp_path, tokenizer, published
):
    texts = [*(char * 5_000_000 + "end" for char in " \na"), None, "", "twice", "twice"]
    pq.write_table(pa.table({"text": texts}), tmp_path / "documents.parquet")
    slots = queries.training_order(spark, str(tmp_path), f"{tmp_path}/out").toPandas()
    shuffled = np.array(list(iterate_sequences(f"{tmp_path}/out")))
    stream = shuffled[slots.sort_values("sequence_id").slot].ravel()[
        : slots.n_tokens.sum()
    ]

    stream.tofile(tmp_path / "flat.bin")
    counts = sorted(queries.token_counts(spark, str(tmp_path)).collect())
    assert {row.file for row in counts} == {"flat.bin"}
    decoded = [
        published.decode(stream[row.start :][: row.n_tokens].tolist()) for row in counts
    ]
    assert decoded == [text or "" for text in texts]


def test_a_folder_without_a_scheme_lies_on_the_default_file_system(
    spark, tiny_dir, tmp_path, tokenizer
):
    hadoop = spark._jsc.hadoopConfiguration()
    usual = hadoop.get("fs.defaultFS")
    corpus = f"file://{tiny_dir}/documents.parquet"
    get_checkpoint_dir(spark)
    hadoop.set("fs.viewfs.mounttable.shared.link./corpus", tmp_path.as_uri())
    hadoop.set("fs.defaultFS", "viewfs://shared")
    try:
        layout = write_training_order(spark, corpus, "/corpus/tokens", tokenizer)
        assert (
            read_training_order(spark, "/corpus/tokens").count() == layout.n_sequences
        )
        assert queries.token_counts(spark, "/corpus/tokens").count() >= 200
    finally:
        hadoop.set("fs.defaultFS", usual)
    assert (tmp_path / "tokens" / "shard-000000.bin").exists()


def test_one_task_writes_a_range_of_shards(
    spark, tiny_dir, tmp_path, tokenizer, monkeypatch
):
    planning, plans = training_order._shard_sizes, []
    monkeypatch.setattr(
        training_order,
        "_shard_sizes",
        lambda *given: plans.append(planning(*given)) or plans[0],
    )
    corpus = f"{tiny_dir}/documents.parquet"
    layout = write_training_order(spark, corpus, str(tmp_path), tokenizer, 100, 20)
    assert plans[0].rdd.getNumPartitions() == 8
    assert len(list(tmp_path.glob("*.bin"))) == layout.n_shards > 50


def test_an_empty_table_gives_no_shards(spark, tmp_path, empty):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.training_order(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert list(iterate_sequences(str(tmp_path / "out"))) == []


def test_the_query_lists_the_slots_of_all_documents(
    spark, tiny_dir, tokenizer, published
):
    texts = pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    stream = np.array(
        reference_token_stream(texts, published, tokenizer.separator), "<u2"
    )
    rows = queries.training_order(spark, tiny_dir).orderBy("sequence_id").collect()
    assert sum(row.n_tokens for row in rows) == len(stream)
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
    for row in rows[:-1]:
        assert row.tokens_crc32 == zlib.crc32(stream[2048 * row.sequence_id :][:2048])


def reference_document_spans(tokens: list[int], separator: int) -> list[tuple]:
    found, start = [], 0
    for place, token in enumerate(tokens):
        if token == separator:
            found.append((len(found), start, place - start, True))
            start = place + 1
    return found + [(len(found), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize("dtype, block", [("<u2", 1), ("<u4", 7), ("<u2", 1 << 20)])
def test_documents_are_stitched_across_any_blocks(spark, tmp_path, dtype, block):
    # The bytes of the ids 256 and 1, side by side, spell the separator 257 across their border.
    contents = {
        "mixed": np.random.default_rng(0).choice([256, 1, 257, 5], 500).tolist(),
        "one long": [5] * 1000 + [257, 257],
        "open": [5] * 14,
        "only": [257],
        "blank": [],
    }
    for name, tokens in contents.items():
        np.array(tokens, dtype).tofile(tmp_path / f"{name}.bin")
    (tmp_path / "notes.txt").write_text("no tokens")
    rows = scan_documents(
        spark, str(tmp_path), 257, dtype, block_tokens=block
    ).collect()
    expected = [
        (name, *d)
        for name, tokens in contents.items()
        for d in reference_document_spans(tokens, 257)
    ]
    assert sorted((Path(row.file).stem, *row[1:]) for row in rows) == sorted(expected)


def test_an_empty_folder_has_no_documents_and_a_torn_file_is_refused(spark, tmp_path):
    assert scan_documents(spark, str(tmp_path), 0).isEmpty()
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="middle of a token"):
        scan_documents(spark, str(tmp_path), 0)
