"""Tests for toxicity scoring. All toxic terms and their obfuscated variants in this file are synthetic."""

import math
import random
import re
from fnmatch import fnmatchcase

import pytest

from linernotes.llm.lexicon import (
    HOMOGLYPHS,
    LEET_SUBSTITUTIONS,
    LexiconMatcher,
    fold_texts,
)
from linernotes.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    prose,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows

LABEL_SCHEMA = "doc_id long, toxic int"
MODEL = ToxicityModel(
    {"snarglop": 1.0, "vexo*": 0.5, "mud brain": 0.8, "mud": 0.1}, ["snarglop beetle"]
)


def weigh(text):
    return LexiconMatcher(MODEL.terms, MODEL.exceptions).weigh(fold_texts([text])[0])


def make_toxic_text(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(2 + len(words) // 60):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["snarglop", f"vexo{rng.choice(SYLLABLES)}x{seed}"]),
        )
    return " ".join(words)


@pytest.mark.parametrize(
    "disguise",
    [
        "SNARGLOP!!",
        "5n4rg10p",
        "$n@rg!op",
        "ѕnаrglор",
        "ｓｎａｒｇｌｏｐ",
        "snar\u200bglop",
        "(snarglop$$$)",
        "𝐬narglop",
    ],
)
def test_matches_obfuscated_terms(disguise):
    assert weigh(f"you {disguise}, you") == (1, 1.0)


def test_terms_match_whole_words_and_stems_match_prefixes():
    assert weigh("snarglops unsnarglop convexo") == (0, 0)
    assert weigh("vexo vexodont snarglop snarglop") == (4, 3.0)
    assert weigh("mud -\n brain, mud") == (2, 0.9)


def test_exception_suppresses_only_matches_within_its_span():
    assert weigh("a Snarglop beetle bit the snarglop") == (1, 1.0)


def naive_toxicity_score(text):
    char_map = {
        char: letter
        for table in (HOMOGLYPHS, LEET_SUBSTITUTIONS)
        for letter, chars in table.items()
        for char in chars
    }

    def tokenize(text):
        return re.findall(
            r"[^\W_]+\*?", "".join(char_map.get(char, char) for char in text.lower())
        )

    def find_spans(phrase):
        patterns = tokenize(phrase)
        starts = range(len(words) - len(patterns) + 1)
        return [
            (i, i + len(patterns))
            for i in starts
            if all(map(fnmatchcase, words[i:], patterns))
        ]

    words, hits = tokenize(text), {}
    exception_spans = [
        span for phrase in MODEL.exceptions for span in find_spans(phrase)
    ]
    for term, weight in MODEL.terms.items():
        for start, end in find_spans(term):
            if not any(low <= start and end <= high for low, high in exception_spans):
                hits[start] = max(weight, hits.get(start, 0))
    density = 100 * sum(hits.values()) / (len(words) + 100)
    return (
        len(hits),
        density,
        1 / (1 + math.exp(-MODEL.intercept - MODEL.slope * density / (1 + density))),
    )


def test_scores_match_naive_scan(spark):
    rng = random.Random(2)
    vocabulary = "snarglop 5N4RG10P ѕnаrglор snarglops beetle vexo v3xodont mud brain, the —".split()
    docs = [
        (doc_id, " ".join(rng.choices(vocabulary, k=doc_id % 40)))
        for doc_id in range(400)
    ]
    scored_df = score_toxicity(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA), MODEL
    ).drop("text")
    assert_same_rows(
        scored_df, [(doc_id, *naive_toxicity_score(text)) for doc_id, text in docs]
    )


def test_fold_texts_is_independent_of_batching():
    texts = ["", "a$", "$b", "\n", "x\ny", "!", "\u200b"]
    assert (
        fold_texts(texts)
        == [fold_texts([text])[0] for text in texts]
        == [" ", " as ", " sb ", " ", " x y ", " ", " "]
    )


def test_scores_decrease_with_length_and_edge_case_rows_score_lowest(spark):
    insults = "snarglop " * 3
    docs = [
        (1, insults + prose(40, 1)),
        (2, insults + prose(4000, 1)),
        (3, f"{LONG_DOCUMENT[1]} {insults}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = score_toxicity(
        with_clashing_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA), "score"),
        MODEL,
    ).collect()
    assert [row.n_hits for row in rows] == [3, 3, 3] + [0] * len(EDGE_CASE_DOCUMENTS)
    assert (
        1
        > rows[0].score
        > 0.9
        > 0.1
        > rows[1].score
        > rows[2].score
        > rows[3].score
        > 0
    )
    assert len({row.score for row in rows[3:]}) == 1


def test_fitted_lexicon_detects_held_out_toxicity_including_unseen_words(spark):
    texts = [prose(30 + i, i) for i in range(400)]
    docs = [
        (doc_id, text if doc_id % 5 else make_toxic_text(text, doc_id))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (1001, 1),
        (1002, 0),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(docs + EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA),
        "label",
        "toxic",
    )
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert {"snargiop", "vexo*"} <= model.terms.keys() and not {
        "sna*",
        "snargio*",
        "vex*",
    } & model.terms.keys()
    held_out_df = score_toxicity(docs_df.filter("doc_id >= 300"), model)
    assert (
        held_out_df.filter(
            "(score >= 0.3) != (doc_id < 400 AND doc_id % 5 = 0)"
        ).collect()
        == []
    )


def test_empty_inputs(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert (
        fit_toxicity_model(empty_df, spark.createDataFrame([], LABEL_SCHEMA), MODEL)
        == MODEL
    )
    assert score_toxicity(empty_df, MODEL).collect() == []
    assert (
        score_toxicity(
            spark.createDataFrame([(1, "text")], DOCUMENT_SCHEMA), ToxicityModel({})
        )
        .first()
        .score
        < 0.01
    )
