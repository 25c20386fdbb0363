import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from linernotes.llm.curriculum import assign_schedules_round_robin, mix_sources
from tests.llm import plain
from tests.llm.samples import LONG_DOCUMENT, EDGE_CASE_DOCUMENTS, with_clashing_columns
from tests.support.rows import assert_same_rows, to_tuples

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SCHEDULES = {
    "hot": [4.0, 0.0],
    "late": [0.0, 0.0, 6.0, 2.0],
    "tiny": [3.0],
    None: [1.0, 2.0],
    "blank": [5.0],
    "gone": [9.0],
}


def integrate_schedule(weights, upper_bound=1.0):
    grid = np.linspace(0, upper_bound, 6001)
    return np.trapezoid(np.interp(grid, np.linspace(0, 1, len(weights)), weights), grid)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["hot", "late", "unscheduled"], [6, 2, 1], k=3000)
    regular_rows = [
        (2000 + i, source, "word " * rng.randint(1, 199))
        for i, source in enumerate(sources)
    ]
    edge_case_rows = [
        (doc_id, None, text) for doc_id, text in [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT]
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        (1, "tiny", "a b c"),
        (1, "tiny", "a b c"),
        (2, "blank", " "),
    ]


@pytest.fixture(scope="module")
def schedules(spark):
    return spark.createDataFrame(
        list(SCHEDULES.items()), "source string, weights array<double>"
    )


@pytest.fixture(scope="module")
def mix(spark, rows, schedules):
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "size",
        "row",
        "position",
        "source_key",
    )
    return mix_sources(docs_df, schedules, share=1.25)


@pytest.fixture(scope="module")
def draws(mix):
    return mix.draws.orderBy("turn").collect()


def test_word_targets_match_iterative_reallocation_and_are_met_exactly(
    rows, mix, draws
):
    source_sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        source_sizes[source] += len(plain.words(text))
    weights = {
        source: float(integrate_schedule(schedule))
        for source, schedule in SCHEDULES.items()
    }
    targets = plain.mixture_targets(source_sizes, weights, share=1.25)
    expected = [
        (source, source_sizes[source], weights.get(source, 0.0), float(targets[source]))
        for source in source_sizes
    ]
    assert_same_rows(mix.sources, expected)
    assert (
        targets["tiny"] == 18
        and targets["late"] == 3 * source_sizes["late"]
        and targets["hot"] < 3 * source_sizes["hot"]
    )
    for draw in draws:
        sampled_words[draw.source] += draw.n_words
    assert sampled_words == Counter(
        {source: round(target) for source, target in targets.items()}
    )


def test_reports_every_row_and_samples_evenly_within_each_source(rows, mix, draws):
    documents = mix.documents.collect()
    assert_same_rows(
        [row[:2] for row in documents],
        [(doc_id, len(plain.words(text))) for doc_id, _, text in rows],
    )
    assert sum(row.n_draws for row in documents) == len(draws)
    for row in documents:
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        assert (
            row.first_turn is None
            if row.taken == 0
            else draws[row.first_turn].doc_id == row.doc_id
        )


def test_draws_are_contiguous_and_ordered_by_position(draws):
    positions = [draw.position for draw in draws]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    assert [draw.turn for draw in draws] == list(range(len(draws)))
    assert [draw.start for draw in draws] == [
        0,
        *accumulate(draw.n_words for draw in draws[:-1]),
    ]


@pytest.mark.parametrize("source", ["hot", "late", "tiny", None])
def test_draw_positions_follow_cumulative_schedule(draws, source):
    source_draws = [draw for draw in draws if draw.source == source]
    words_per_area = sum(draw.n_words for draw in source_draws) / integrate_schedule(
        SCHEDULES[source]
    )
    offset = 0
    for draw in source_draws:
        assert (
            offset - 0.5
            <= words_per_area * integrate_schedule(SCHEDULES[source], draw.position)
            <= offset + draw.n_words + 0.5
        )
        offset += draw.n_words


def test_result_depends_on_seed_but_not_partitioning(
    spark, configure, many_partitions, rows, schedules, mix, draws
):
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    docs_df = spark.createDataFrame(rows[::-1], DOCUMENT_SCHEMA).repartition(5)
    repartitioned_mix = mix_sources(docs_df, schedules, share=1.25)
    assert repartitioned_mix.draws.orderBy("turn").collect() == draws
    assert_same_rows(repartitioned_mix.documents, mix.documents, tolerance=0)
    assert (
        mix_sources(docs_df, schedules, share=1.25, seed=-1)
        .draws.orderBy("turn")
        .collect()
        != draws
    )


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark, many_partitions):
    sorted_sources = ["", "Z", "a", "～", "\U0001f642", None]
    docs_df = spark.createDataFrame(
        [(source,) for source in sorted_sources[::-1] * 2], "source string"
    )
    assert dict(
        to_tuples(assign_schedules_round_robin(docs_df, [[1], [2], [3], [4]]))
    ) == dict(zip(sorted_sources, zip([1, 2, 3, 4, 1, 2])))


@pytest.mark.parametrize(
    "given", [[[1.0, -1.0]], [[float("nan")]], [[None]], [[]], [None], [[1.0], [2.0]]]
)
def test_rejects_invalid_schedule(spark, given):
    schedules_df = spark.createDataFrame(
        [("a", weights) for weights in given], "source string, weights array<double>"
    )
    with pytest.raises(Exception, match="the source a needs one schedule"):
        mix_sources(
            spark.createDataFrame([(1, "a", "text")], DOCUMENT_SCHEMA), schedules_df
        )


@pytest.mark.parametrize("given", [[], [(1, "hot", None)], [(1, "unscheduled", "a b")]])
def test_returns_no_draws_without_eligible_documents(spark, schedules, given):
    mix = mix_sources(spark.createDataFrame(given, DOCUMENT_SCHEMA), schedules)
    assert mix.draws.isEmpty() and [
        (row.target, row.taken) for row in mix.documents.collect()
    ] == [(0, 0)] * len(given)
