"""Detect licence names and notices, tolerating inserted or deleted names, years and clauses.

All templates are compiled into one word-level suffix automaton. Each text is streamed through it to
find long matches. Matches that appear in the same order in the text and in a template are chained
into a span covering part of that template. No shuffle is required.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.batches import apply_text_udf, to_struct_array
from seatcast.llm.licence_texts import TEMPLATES, Template
from seatcast.llm.rows import pack_row, unpack_row
from seatcast.llm.suffix_automaton import Match, SuffixAutomaton
from seatcast.sources import files

# Limits the size of the broadcast automaton. Enough for about 100 full licence texts.
MAX_TEMPLATE_BYTES = 2 << 20

# score = covered words / (template words + smoothing), so a two-word licence name scores 0.5.
_SCORE_SMOOTHING_WORDS = 2

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps all other bytes to a space.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class ChainingConfig:
    """Match thresholds: at least ``min_match`` words (or a full template), within ``max_gap``."""

    min_match: int = 4
    max_gap: int = 40

    def __post_init__(self):
        if self.min_match < 2 or self.max_gap < 0:
            raise ValueError("a match needs two words, and a gap cannot be negative")


class Span(NamedTuple):
    """Word range [``start``, ``end``) matching ``covered`` words of template index ``template``.

    ``outdone`` is True if the span lies mostly within spans that cover more words, such as a name
    inside its notice, or a notice that better matches a near-identical licence. Use the code point
    range [``char_start``, ``char_end``) to extract or remove the matched text.
    """

    start: int
    end: int
    template: int
    label: str
    covered: int
    coverage: float
    score: float
    outdone: bool
    char_start: int
    char_end: int


_SPANS_SCHEMA = """array<struct<start long, end long, template long, label string, covered long,
    coverage double, score double, outdone boolean, char_start long, char_end long>>"""
_ARROW_TYPES = {
    int: pa.int64(),
    str: pa.string(),
    float: pa.float64(),
    bool: pa.bool_(),
}
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({n: _ARROW_TYPES[t] for n, t in Span.__annotations__.items()})
)


class _Chain(NamedTuple):
    covered: int
    start: int
    last: Match


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of ASCII-lowercased words and per-text word counts."""
    normalized = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""]).translate(
        _WORD_TRANSLATION_TABLE
    )
    edges = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
    )
    starts = edges[0::2]
    offsets = np.append(0, np.cumsum(edges[1::2] - edges[0::2]))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    counts = np.diff(starts.searchsorted(text_ends), prepend=0)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), counts


def _word_boundaries(text: str) -> np.ndarray:
    """Return the (start, end) code point offsets of each word as an (n_words, 2) array."""
    data = np.frombuffer(text.encode().translate(_WORD_TRANSLATION_TABLE), np.uint8)
    in_word = data[data & 0xC0 != 0x80] != ord(" ")
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def _chain_matches(matches: Sequence[Match], max_gap: int) -> Iterator[_Chain]:
    """Yield the highest-coverage chain ending at each match of a single template.

    Words shared by overlapping matches, in either the text or the template, are counted once.
    """
    window = deque()
    max_length = max(match.length for match in matches)
    for match in matches:
        while (
            window and window[0].last.text_end < match.text_end - max_length - max_gap
        ):
            window.popleft()
        best = _Chain(match.length, match.text_end - match.length, match)
        for covered, start, last in reversed(window):
            distance = match.text_end - last.text_end
            if distance > match.length + max_gap:
                break
            added = min(match.length, distance, match.end - last.end)
            if added > 0 and distance - added <= max_gap:
                best = max(best, _Chain(covered + added, start, match))
        window.append(best)
        yield best


def _validate_template_size(n_bytes: int) -> None:
    if n_bytes > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_BYTES} bytes: scan for them in parts"
        )


def read_templates(
    spark: SparkSession, folder: str, min_coverage: float = 0.5
) -> list[Template]:
    """Load each UTF-8 ``<label>.txt`` in a folder as a licence template with a lowercase label."""
    templates, n_bytes = [], 0
    for name in files.list_names(spark, folder):
        if name.endswith(".txt"):
            content = files.read_first_bytes(
                spark, f"{folder}/{name}", MAX_TEMPLATE_BYTES + 1
            )
            _validate_template_size(n_bytes := n_bytes + len(content))
            label = name.removesuffix(".txt").lower()
            templates.append(Template(label, content.decode("utf-8-sig"), min_coverage))
    return templates


class LicenceScanner:
    """Licence matcher backed by a suffix automaton whose size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        chaining: ChainingConfig = ChainingConfig(),
    ):
        _validate_template_size(
            sum(len(template.text.encode()) for template in templates)
        )
        words, counts = _words(
            pa.array([template.text for template in templates], pa.string())
        )
        if not templates or counts.min() < 2:
            raise ValueError("a scan needs templates, each of at least two words")
        encoded = words.dictionary_encode()
        tokens = encoded.indices.to_numpy().astype(np.int64)
        sequences = [seq.tolist() for seq in np.split(tokens, counts.cumsum()[:-1])]
        self._templates = templates
        self._sizes = counts.tolist()
        self._max_gap = chaining.max_gap
        self._vocabulary = encoded.dictionary
        self._neighbours = tokens[:-1] << 32 | tokens[1:]
        self._automaton = SuffixAutomaton(
            sequences, counts.clip(max=chaining.min_match).tolist()
        )

    def _stretches(
        self, tokens: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the word ranges within each text whose bigrams all occur in the templates.

        Every match lies within one of these ranges, so the automaton can skip all other words.
        """
        in_vocab = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        bigram_mask = np.zeros(len(tokens) + 1, bool)
        bigram_mask[in_vocab + 1] = np.isin(
            tokens[in_vocab] << 32 | tokens[in_vocab + 1], self._neighbours
        )
        bigram_mask[text_starts] = False
        edges = np.flatnonzero(np.diff(bigram_mask))
        return zip(edges[0::2].tolist(), (edges[1::2] + 1).tolist())

    def _spans(self, matches: Sequence[Match], text: str) -> list[Span]:
        """Return each template's best non-overlapping chains as spans, sorted by position."""
        by_template = defaultdict(list)
        for match in matches:
            by_template[match.sequence].append(match)
        chains = [
            (-covered, self._sizes[template_id], start, last.text_end, template_id)
            for template_id, template_matches in by_template.items()
            for covered, start, last in _chain_matches(template_matches, self._max_gap)
            if covered
            >= self._templates[template_id].min_coverage * self._sizes[template_id]
        ]
        n_words = matches[-1].text_end
        boundaries = _word_boundaries(text)
        spans = []
        span_mask = bytearray(n_words)
        template_masks = defaultdict(lambda: bytearray(n_words))
        for neg_covered, size, start, end, template_id in sorted(chains):
            if 1 not in template_masks[template_id][start:end]:
                superseded = 2 * span_mask.count(1, start, end) > end - start
                span_mask[start:end] = template_masks[template_id][start:end] = (
                    b"\x01" * (end - start)
                )
                covered, label = -neg_covered, self._templates[template_id].label
                scores = covered / size, covered / (size + _SCORE_SMOOTHING_WORDS)
                char_range = int(boundaries[start, 0]), int(boundaries[end - 1, 1])
                spans.append(
                    Span(
                        start,
                        end,
                        template_id,
                        label,
                        covered,
                        *scores,
                        superseded,
                        *char_range,
                    )
                )
        return sorted(spans)

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Span]]]:
        """Return the word count and matched spans of each text."""
        words, counts = _words(texts)
        tokens = (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        text_starts = counts.cumsum() - counts
        matches = [[] for _ in counts]
        for start, end in self._stretches(tokens, text_starts):
            for match in self._automaton.maximal_matches(tokens[start:end].tolist()):
                text_idx = text_starts.searchsorted(start, "right") - 1
                text_end = match.text_end + start - int(text_starts[text_idx])
                matches[text_idx].append(match._replace(text_end=text_end))
        spans = [
            self._spans(hits, texts[i].as_py()) if hits else []
            for i, hits in enumerate(matches)
        ]
        return counts, spans


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Scan each document for licences, adding ``n_words``, ``spans``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Matching is
    case-insensitive for ASCII only. A template that occurs twice produces two spans. ``labels`` is
    sorted and excludes spans flagged ``outdone``; ties go to the shorter template, then the earlier
    one. ``score`` is the maximum span score, or 0 if there are no spans.

    Texts are never truncated, and null or empty texts have zero words. Rows are scanned
    independently, so duplicates are preserved and empty input gives an empty result. Other columns
    are passed through unless their names collide with an added column.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        LicenceScanner(templates, chaining)
    )

    def scan(texts: pa.Array) -> pa.Array:
        n_words, spans = scanner.value.scan(texts)
        return to_struct_array(
            n_words=n_words, spans=pa.array(spans, _SPANS_ARROW_TYPE)
        )

    scanned = pack_row(
        docs, found=apply_text_udf(scan, f"struct<n_words long, spans {_SPANS_SCHEMA}>")
    )
    labelled = scanned.select(
        "row",
        "found.*",
        F.expr(
            "array_sort(array_distinct(filter(found.spans, s -> NOT s.outdone).label)) labels"
        ),
        F.expr("coalesce(array_max(found.spans.score), 0) AS score"),
    )
    return unpack_row(labelled, "n_words", "spans", "labels", "score")
