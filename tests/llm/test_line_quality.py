import math
import random
import re
from itertools import pairwise, product

from linernotes.llm.line_quality import PRIOR, fit_line_model, score_quality
from tests.llm import plain
from tests.llm.samples import (
    COLLIDING_WORDS,
    DOCUMENT_SCHEMA,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    prose,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows, to_tuples

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"


def menu(words, seed):
    return prose(words, seed).replace(" ", " | ")


def compute_line_features(text, model):
    """Yield the line number, word count and weighted feature sum of each non-blank line."""
    words, lines = plain.words(text), text.split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram in trigrams[:i]
        for offset in range(3)
    }
    start = 0
    for line_number, line in enumerate(lines):
        if line_words := plain.words(line):
            n_words = len(line_words)
            smoothed_chars = len("".join(line_words)) + 4
            features = [
                1,
                min(math.log2(n_words) / 6, 1),
                line_words[-1].endswith((".", "?")) / 4,
                min(len(re.findall("[#*$%&|<>]", line)) / n_words, 1),
                min(line.count("!") / n_words, 1),
                len(re.findall("[A-Z]", line)) / smoothed_chars,
                len(re.findall("[0-9]", line)) / smoothed_chars,
                len(repeated_positions.intersection(range(start, start + n_words)))
                / n_words,
                line in lines[:line_number],
            ]
            yield line_number, n_words, sum(
                value * weight
                for value, weight in zip(features, model.features, strict=True)
            )
            start += n_words


def brute_force_verdict(text, model):
    lines = list(compute_line_features(text, model))
    transition_scores = {(True, False): model.leave, (False, True): model.enter}

    def score_labelling(labels):
        unary_score = sum(
            line[2] for line, is_content in zip(lines, labels) if is_content
        )
        return unary_score + sum(
            transition_scores.get(pair, 0) for pair in pairwise(labels)
        )

    best_labels = max(product([True, False], repeat=len(lines)), key=score_labelling)
    content_share = sum(
        line[1] for line, is_content in zip(lines, best_labels) if is_content
    ) / max(len(plain.words(text)), 1)
    boilerplate_lines = [
        line[0] for line, is_content in zip(lines, best_labels) if not is_content
    ]
    return (
        boilerplate_lines,
        content_share,
        content_share >= 0.5 and not plain.quality_counts(text)[-1],
    )


def test_quality_scores_match_brute_force(spark):
    rng = random.Random(5)
    generators = [
        prose,
        prose,
        menu,
        lambda *args: prose(*args).upper() + " 2024!!",
        lambda *args: " ",
    ]

    def generate_line():
        return rng.choice(generators)(rng.choice([2, 9, 30]), rng.randrange(12))

    docs = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 10))))
        for doc_id in range(200)
    ]
    expected = [(doc_id, *brute_force_verdict(text, PRIOR)) for doc_id, text in docs]
    scored_df = score_quality(spark.createDataFrame(docs, DOCUMENT_SCHEMA))
    assert_same_rows(
        scored_df.select("doc_id", "boilerplate_lines", "content_share", "kept"),
        expected,
    )
    assert scored_df.select("base_failed", "kept").distinct().count() == 3


def test_hash_collisions_do_not_count_as_repeats(spark):
    first, second = COLLIDING_WORDS
    docs_df = spark.createDataFrame(
        [(1, f"a {first} b a {second} b"), (2, f"a {first} b a {first} b")],
        DOCUMENT_SCHEMA,
    )
    assert_same_rows(
        score_quality(docs_df).select("doc_id", "n_repeat_words"), [(1, 0), (2, 6)]
    )


def test_counts_match_reference_on_edge_cases_and_long_texts(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        LONG_DOCUMENT,
        (1, "a b c d a b c <x> 100%"),
        (2, prose(49, 2)),
        (3, prose(50, 3)),
    ]
    scored_df = score_quality(
        with_clashing_columns(
            spark.createDataFrame(docs, DOCUMENT_SCHEMA), "kept", "N_WORDS"
        )
    )
    assert_same_rows(
        scored_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *plain.quality_counts(text)) for doc_id, text in docs],
    )
    assert scored_df.filter(
        "base_failed = kept OR `a.b` != 'theirs' OR found != 'theirs'"
    ).isEmpty()


def test_repeated_word_ratio_of_exactly_half_passes(spark):
    repeated_text = f"{prose(20, 'repeated')}\n{prose(20, 'repeated')}"
    docs_df = spark.createDataFrame(
        [(n_words, f"{prose(n_words, 1)}\n{repeated_text}") for n_words in (39, 40)],
        DOCUMENT_SCHEMA,
    )
    assert_same_rows(
        score_quality(docs_df).select("doc_id", "base_failed", "kept"),
        [(39, True, False), (40, False, True)],
    )


def test_labels_lines_in_context_and_filters_by_content_share(spark):
    ambiguous_line = "Doka & lormi fenta"
    mostly_prose = "\n".join(
        [menu(17, 1), "", prose(34, 2), ambiguous_line, prose(34, 3)]
    )
    mostly_menu = "\n".join([menu(34, 1), ambiguous_line, menu(17, 2), prose(34, 3)])
    scored_df = score_quality(
        spark.createDataFrame([(1, mostly_prose), (2, mostly_menu)], DOCUMENT_SCHEMA)
    )
    expected = [([0], 72 / 105, True), ([0, 1, 2, 3], 34 / 137, False)]
    assert_same_rows(
        scored_df.select("boilerplate_lines", "content_share", "kept"), expected
    )


def test_fitted_model_detects_boilerplate_missed_by_prior(spark):
    docs = [
        (i, prose(80, i) if i % 3 else prose(80, i).replace("a", "0").replace("e", "1"))
        for i in range(300)
    ]
    labels = [(i, min(i % 3, 1)) for i in range(200)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (1001, 1),
    ]
    docs_df = spark.createDataFrame(docs + EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    model = fit_line_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    held_out_df = docs_df.filter("doc_id BETWEEN 200 AND 299")
    assert score_quality(held_out_df, PRIOR).filter("NOT kept").isEmpty()
    assert (
        score_quality(held_out_df, model).filter("kept = (doc_id % 3 > 0)").count()
        >= 95
    )


def test_handles_empty_inputs(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert fit_line_model(empty_df, spark.createDataFrame([], LABEL_SCHEMA)) == PRIOR
    assert to_tuples(score_quality(empty_df)) == []
