"""Score document quality by the fraction of words that are in content lines.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate. Adjacent
lines tend to share a label, so a short line within prose is kept and an ordinary line within a menu is dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linernotes.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    count_per_segment,
    list_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from linernotes.llm.batches import with_kernel_columns
from linernotes.llm.crf import Forest, Weights, fit, viterbi
from linernotes.llm.fitting import bounded_sample, labelled_texts
from linernotes.llm.words import TokenizedTexts
from linernotes.sources import scratch

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
MAX_CHAIN_LINES = 8

# Prior weight of each line feature, before any training. Positive weights favour content.
PRIOR_FEATURE_WEIGHTS = {
    "constant": 3.0,
    "length": 1.0,
    "ends_like_a_sentence": 0.5,
    "symbols_per_word": -16.0,
    "exclamations_per_word": -4.0,
    "capitals_per_character": -3.0,
    "digits_per_character": -2.0,
    "share_said_before": -4.0,
    "is_duplicate": -2.0,
}
PRIOR = Weights(tuple(PRIOR_FEATURE_WEIGHTS.values()), leave=-2.0, enter=-2.0)
PRIOR_PRECISION = 5.0

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode the values as integer codes, assigned in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _flag_repeated_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return two word masks for n-grams repeated within a text: all occurrences, and all but the first.

    N-gram ids start as the text id and are refined one word at a time, comparing exact bytes.
    """
    starts, bounds = words.windows(REPEAT_NGRAM_SIZE)
    word_ids = _factorize(words.to_arrow())
    ngram_ids = segment_ids(bounds)
    for offset in range(REPEAT_NGRAM_SIZE):
        ngram_ids = _factorize(pa.array(ngram_ids << 32 | word_ids[starts + offset]))
    is_repeated, is_seen_before = np.zeros((2, len(words.starts)), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    is_seen_before[
        starts[~run_starts(np.maximum.accumulate(ngram_ids)), None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return is_repeated, is_seen_before


class LineFeatures:
    """The ``counts`` and ``features`` of non-blank lines, with per-text offsets (``bounds``) and line ``numbers``."""

    def __init__(self, texts: list[bytes]):
        words = TokenizedTexts(texts)
        line_offsets = np.flatnonzero(words.flag_bytes(b"\n")) + 1
        word_offsets = np.searchsorted(words.starts, line_offsets)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        first_lines = np.searchsorted(line_offsets, words.text_bounds)
        self.bounds = np.searchsorted(non_blank, first_lines)
        text_ids = segment_ids(self.bounds)
        self.numbers = non_blank - first_lines[text_ids]

        def count_bytes(byte_values) -> np.ndarray:
            return count_per_segment(words.flag_bytes(byte_values), line_offsets)[
                non_blank
            ]

        line_ids = _factorize(to_binary_array(line_offsets, words.data))[non_blank]
        is_duplicate = np.ones(len(non_blank), np.int64)
        is_duplicate[np.unique(text_ids << 32 | line_ids, return_index=True)[1]] = 0
        n_words = np.diff(word_offsets)[non_blank]
        n_chars = np.diff(lengths_to_offsets(words.ends - words.starts)[word_offsets])[
            non_blank
        ] - count_bytes(range(0x80, 0xC0))
        n_symbols = count_bytes(SYMBOLS)
        n_repeated, n_seen_before = (
            count_per_segment(mask, word_offsets)[non_blank]
            for mask in _flag_repeated_words(words)
        )
        last_byte = np.frombuffer(words.data, np.uint8)[
            words.ends[word_offsets[non_blank + 1] - 1] - 1
        ]
        features = {
            "constant": np.ones(len(non_blank)),
            "length": np.minimum(np.log2(n_words) / 6, 1),
            "ends_like_a_sentence": np.isin(last_byte, list(b".?")) / 4,
            "symbols_per_word": np.minimum(n_symbols / n_words, 1),
            "exclamations_per_word": np.minimum(count_bytes(b"!") / n_words, 1),
            "capitals_per_character": count_bytes(range(ord("A"), ord("Z") + 1))
            / (n_chars + 4),
            "digits_per_character": count_bytes(b"0123456789") / (n_chars + 4),
            "share_said_before": n_seen_before / n_words,
            "is_duplicate": is_duplicate,
        }
        self.features = np.column_stack(
            [features[name] for name in PRIOR_FEATURE_WEIGHTS]
        )
        self.counts = n_words, n_chars, n_symbols, is_duplicate, n_repeated

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self.bounds])


def _line_chain_features(texts: list[bytes]) -> list[pa.Array]:
    """Split each text into runs of up to ``MAX_CHAIN_LINES`` consecutive lines and return their flattened features."""
    lines = LineFeatures(texts)
    starts = np.flatnonzero(
        concat_ranges(0, np.diff(lines.bounds)) % MAX_CHAIN_LINES == 0
    )
    runs = to_list_array(
        np.r_[starts, lines.bounds[-1]] * len(PRIOR_FEATURE_WEIGHTS),
        lines.features.ravel(),
    )
    return [to_list_array(np.searchsorted(starts, lines.bounds), runs)]


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 5000, max_runs: int = 8000
) -> Weights:
    """Train the CRF on at most ``max_runs`` runs of lines from at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0), and each line inherits its document's label. Unrelated runs
    are concatenated in groups of four, so the chains contain content/boilerplate transitions like real pages.
    Null ids, labels and texts are ignored and duplicates count once. Returns ``PRIOR`` if no training data remains.
    """
    texts = labelled_texts(docs, labels, "quality", max_documents)
    featurized = with_kernel_columns(
        texts, _line_chain_features, ["text"], "runs array<array<double>>"
    )
    with scratch.temporary_stage(docs.sparkSession) as stage:
        sample = bounded_sample(
            stage(featurized.selectExpr("label", "explode(runs) AS run")), max_runs
        ).toArrow()
    runs = sample["run"].combine_chunks()
    run_ids = segment_ids(list_offsets(runs) // len(PRIOR_FEATURE_WEIGHTS))
    depth = concat_ranges(0, np.bincount(run_ids // 4))
    chains = Forest(np.where(depth > 0, np.arange(len(run_ids)) - 1, -1), depth)
    features = runs.flatten().to_numpy().reshape(-1, len(PRIOR_FEATURE_WEIGHTS))
    return fit(
        chains, features, sample["label"].to_numpy()[run_ids], PRIOR, PRIOR_PRECISION
    )


def score_quality(
    docs: DataFrame,
    model: Weights = PRIOR,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add counts, line labels and quality flags computed from ``text`` to each row, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text;
    - ``boilerplate_lines`` (0-based line numbers) and ``content_share`` (the fraction of words in the other lines);
    - ``base_failed``: true if the text has too few words or too many repeated words;
    - ``kept``: true if ``base_failed`` is false and ``content_share`` is at least ``min_content_share``.

    A null, empty or blank text has all-zero counts and fails. Long texts are not truncated.
    Tied lines are labelled as content, and a count or share equal to its threshold passes.
    Rows are scored independently, so duplicate rows get identical results and empty input gives empty output.
    Other columns pass through unchanged, including nulls, unless a new column of the same name overwrites them.
    """

    def label_lines(texts: list[bytes]) -> list:
        lines = LineFeatures(texts)
        is_content = viterbi(
            lines.features @ model.features, lines.bounds, model.leave, model.enter
        )
        counts = [lines.per_text(values) for values in lines.counts]
        boilerplate_lines = to_list_array(
            lengths_to_offsets(lines.per_text(~is_content)),
            lines.numbers[~is_content].astype(np.int32),
        )
        return [
            *counts,
            boilerplate_lines,
            lines.per_text(lines.counts[0] * is_content) / np.maximum(counts[0], 1),
        ]

    labelled = with_kernel_columns(
        docs,
        label_lines,
        ["text"],
        f"{COUNTS_SCHEMA}, boilerplate_lines array<int>, content_share double",
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    is_kept = ~base_failed & (col("content_share") >= min_content_share)
    return labelled.withColumns({"base_failed": base_failed, "kept": is_kept})
