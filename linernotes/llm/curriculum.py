"""Mix sources according to target weights that vary during training, using only built-in Spark functions.

A *schedule* lists a source's weight at evenly spaced points from 0 (start of training) to 1 (end), with linear
interpolation in between. Its total integral determines how many words the source contributes, and its integral
up to a point determines how many of them should have been consumed by then. Inverting this cumulative
distribution (CDF) assigns each document a position, and a range sort by position interleaves the sources.

Planning the order shuffles only ids and sizes. All running totals are computed over range partitions, so neither
a dominant source nor millions of small sources end up in a single task. ``training_texts`` then joins the texts
and sorts them into the planned order.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    sqrt,
    try_divide,
)

from linernotes.operators.partitioning import skew_join
from linernotes.operators.sequences import add_running_aggregates, total
from linernotes.sources import scratch

# Non-null join key for the source. Sorts by code point, with the null source last.
_SOURCE_KEY_EXPR = "coalesce('+' || source, '-') AS source_key"
_VERSION_EXPR = "xxhash64(doc_id, text) AS version"
_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


class Curriculum(NamedTuple):
    """The result of ``mix_sources``.

    ``sources`` has one row per source: its mean ``weight``, and its ``source_size`` and ``target`` in words.
    ``draws`` is the training order, with one row per sampled occurrence of a document: its index ``turn`` and word
    offset ``start`` (both zero-based), ``position`` from 0 to 1, ``doc_id``, ``source``, ``epoch`` and ``n_words``.
    Its ``version``, a hash of the id and text, distinguishes different texts that share an id.
    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words
    sampled), ``n_draws``, and ``first_position`` and ``first_turn``, which are null if it was never sampled.
    """

    sources: DataFrame
    draws: DataFrame
    documents: DataFrame


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources in ``docs``, ordered by code point with null last."""
    sources = (
        docs.selectExpr("string(source) AS source")
        .distinct()
        .selectExpr("source", _SOURCE_KEY_EXPR)
    )
    indexed_sources = add_running_aggregates(
        sources, [], ["source_key"], earlier=total(lit(1))
    )
    schedule_array = array(
        *(array(*(lit(float(weight)) for weight in schedule)) for schedule in schedules)
    )
    schedule_index = (coalesce("earlier", lit(0)) % len(schedules)).cast("int")
    return indexed_sources.select(
        "source", get(schedule_array, schedule_index).alias("weights")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's validated ``weights``, their cumulative integral ``areas``, and the mean ``weight``."""
    typed_schedules = schedules.selectExpr(
        "string(source) AS source", "CAST(weights AS array<double>) AS weights"
    )
    in_range = (
        "size(min(weights)) > 0 AND forall(min(weights), w -> w BETWEEN 0 AND 1e12)"
    )
    error_message = "'the source ' || coalesce(min(source), 'null') || ' needs one schedule of weights from 0 to 1e12'"
    return (
        typed_schedules.groupBy(expr(_SOURCE_KEY_EXPR))
        .agg(
            expr(
                f"if(min(weights) = max(weights) AND {in_range}, min(weights), raise_error({error_message})) weights"
            )
        )
        .withColumn(
            "weights", expr("if(size(weights) = 1, weights || weights, weights)")
        )
        .withColumn(
            "areas",
            expr(
                "aggregate(sequence(1, size(weights) - 1), array(0d),"
                " (areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2))"
            ),
        )
        # Decimal sums do not depend on summation order, so results are exactly reproducible.
        .withColumn(
            "weight",
            expr("CAST(element_at(areas, -1) / (size(areas) - 1) AS decimal(27, 14))"),
        )
    )


def _with_targets(
    sources: DataFrame, share: float, max_epochs: int, stage: scratch.Stage
) -> DataFrame:
    """Allocate the word budget by water-filling: each staged source gets ``scale * weight`` words, up to its cap.

    Sources saturate in order of cap divided by weight. Assuming that exactly the first k are saturated
    underestimates the scale unless k is correct, so the true scale is the maximum over all k.
    """
    word_cap = col("source_size") * max_epochs
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted_sources = sources.filter("weight > 0").select(
        "source_key", "weight", word_cap.alias("limit")
    )
    sort_cols = [expr("limit / double(weight)"), "source_key"]
    ranked_sources = add_running_aggregates(
        weighted_sources,
        [],
        sort_cols,
        stage,
        spent=total(col("limit")),
        retired=total(col("weight")),
    )
    remaining_budget = lit(share * (total_words or 0)) - coalesce("spent", lit(0))
    (scale,) = ranked_sources.agg(
        F.max(
            remaining_budget
            / (lit(total_weight) - coalesce("retired", lit(0))).cast("double")
        )
    ).first()
    return sources.withColumn(
        "target",
        least(word_cap.cast("double"), col("weight").cast("double") * (scale or 0)),
    )


def _inverse_schedule_cdf(quantile: Column) -> Column:
    """Map a quantile of a source's words to a training position by solving a quadratic in ``weights`` and ``areas``."""

    def invert(area: Column) -> Column:
        segment = greatest(
            size(F.filter("areas", lambda cumulative_area: cumulative_area < area)) - 1,
            lit(0),
        )
        start_weight = get("weights", segment)
        end_weight = get("weights", segment + 1)
        remaining_area = area - get("areas", segment)
        current_weight = sqrt(
            greatest(
                start_weight * start_weight
                + 2 * (end_weight - start_weight) * remaining_area,
                lit(0.0),
            )
        )
        fraction = least(
            coalesce(
                try_divide(2 * remaining_area, start_weight + current_weight), lit(0.0)
            ),
            lit(1.0),
        )
        return (segment + fraction) / (size("areas") - 1)

    return aggregate(
        array(quantile), element_at("areas", -1), lambda acc, x: acc * x, invert
    )


def _sample_draws(docs_with_targets: DataFrame, seed: int) -> DataFrame:
    """Emit one draw per document and epoch up to the source's target, positioned by a random word of the draw."""
    quota = "bigint(round(target))"
    epochs = f"sequence(0, int(({quota} - 1 - earlier) div source_size))"
    jitter = expr(
        f"(shiftrightunsigned(xxhash64({seed}L, epoch, doc_id), 12) + 0.5d) / {2**52}d"
    )
    return (
        docs_with_targets.filter(f"size > 0 AND earlier < {quota}")
        .withColumn("epoch", explode(expr(epochs)))
        .withColumn("due", expr("earlier + epoch * source_size"))
        .withColumn("n_words", expr(f"least(size, {quota} - due)"))
        .withColumn(
            "position",
            _inverse_schedule_cdf((col("due") + jitter * col("n_words")) / expr(quota)),
        )
        .select(
            "position", "source", "due", "row", "doc_id", "epoch", "n_words", "version"
        )
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Curriculum:
    """Order documents for training so that each ``source`` follows its ``weights`` in ``schedules``.

    The word budget is ``share`` times the word count of ``docs``, allocated in proportion to mean weight. Each
    source is capped at ``max_epochs`` times its size, and any shortfall is redistributed by weight where possible.
    A source uses the same random document order in every epoch, which keeps repeats of a document far apart.
    Its last draw is truncated at the target, so that draw's ``n_words`` may be less than the document size.

    A null source is treated as a separate source. Sources without a schedule have weight 0, and schedules without
    documents are ignored. Null and empty texts have size 0 and are never sampled; long texts count in full.
    Every row is a document, even with a null or duplicate id. Ties in position are broken by source, then by order
    within the source, so the result depends on the seed but not on partitioning. Empty input gives empty
    results. Only ``doc_id``, ``source`` and ``text`` are read, so other columns cannot cause name collisions.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    size_expr = f"bigint(coalesce(regexp_count(text, {_WORD_PATTERN}), 0)) AS size"
    row_id_expr = "monotonically_increasing_id() AS row"
    doc_sizes = docs.selectExpr(
        "doc_id", _VERSION_EXPR, "string(source) AS source", size_expr, row_id_expr
    )
    with scratch.temporary_stage(docs.sparkSession) as stage:
        keyed_docs = stage(doc_sizes).selectExpr("*", _SOURCE_KEY_EXPR)
        source_sizes = keyed_docs.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        scheduled_sources = stage(
            source_sizes.join(
                _integrate_schedules(schedules), "source_key", "left"
            ).fillna(0, ["weight"])
        )
        sources = scratch.stage(
            _with_targets(scheduled_sources, share, max_epochs, stage)
        )
        random_order = [
            expr(f"xxhash64({seed}L, doc_id)"),
            "doc_id",
            "size",
            "version",
            "row",
        ]
        docs_with_offsets = add_running_aggregates(
            keyed_docs.drop("source"),
            ["source_key"],
            random_order,
            stage,
            earlier=total(col("size")),
        )
        # Materialise the result: a range sort rescans its input for each sampling pass and would recompute these joins.
        docs_with_targets = scratch.stage(
            skew_join(docs_with_offsets.fillna(0, ["earlier"]), sources, "source_key")
        )

    sort_cols = ["position", "source", "due"]
    draws = add_running_aggregates(
        _sample_draws(docs_with_targets, seed),
        [],
        sort_cols,
        turn=total(lit(1)),
        start=total(col("n_words")),
    )
    draws = draws.fillna(0, ["turn", "start"])
    draw_stats = draws.groupBy("row").agg(
        F.sum("n_words").alias("taken"),
        count("*").alias("n_draws"),
        F.min("position").alias("first_position"),
        F.min("turn").alias("first_turn"),
    )
    documents = docs_with_targets.select(
        "row", "doc_id", "size", "source_size", "target"
    ).join(draw_stats, "row", "left")
    return Curriculum(
        sources.selectExpr(
            "source", "source_size", "double(weight) AS weight", "target"
        ),
        draws.select(
            "turn",
            "start",
            "position",
            "doc_id",
            "source",
            "epoch",
            "n_words",
            "version",
        ),
        documents.drop("row").fillna(0, ["taken", "n_draws"]),
    )


def training_texts(docs: DataFrame, draws: DataFrame) -> DataFrame:
    """Join ``draws`` to their ``text`` in ``docs`` and range-sort them so that files are written in training order.

    To resume a training run, pass only the draws from a given ``turn`` onward. A partial draw is truncated after
    ``n_words`` words; all other texts are unchanged, regardless of length. Each document has few draws and
    duplicate rows are dropped before the join, so neither large sources nor duplicates create hot keys.

    Rows with a null or duplicate id are matched to their own text, null and empty texts have no draws, and ``turn``
    is unique. Empty ``draws`` give an empty result. Only ``doc_id`` and ``text`` are read from ``docs``.
    """
    join_key = "struct(doc_id, version) AS document"
    texts = (
        docs.selectExpr("doc_id", _VERSION_EXPR, "text")
        .selectExpr(join_key, "text")
        .dropDuplicates(["document"])
    )
    words_with_whitespace = (
        rf"regexp_extract_all(text, r'\G[\x20\x09-\x0D]*+' || {_WORD_PATTERN}, 0)"
    )
    truncated_text = f"if(n_words < regexp_count(text, {_WORD_PATTERN}), array_join(slice({words_with_whitespace}, 1, int(n_words)), ''), text)"
    draws_with_text = skew_join(
        draws.selectExpr("*", join_key), texts, "document"
    ).drop("document")
    return draws_with_text.withColumn("text", expr(truncated_text)).orderBy("turn")


def phase_shares(draws: DataFrame, num_phases: int = 10) -> DataFrame:
    """Compute the actual mix: ``n_words`` and their ``share`` for each training ``phase`` and ``source``.

    Phases are zero-based and have equal word counts, except that the last may be smaller. A draw that spans phases
    is split between them. A source, including the null source, has no row for phases in which it has no words.
    """
    if num_phases < 1:
        raise ValueError("there must be at least one phase")
    total_words = draws.agg(F.sum("n_words")).first()[0] or 1
    phase_size = f"{-(-total_words // num_phases)}L"
    draws_by_phase = draws.selectExpr(
        "*",
        f"explode(sequence(start div {phase_size}, (start + n_words - 1) div {phase_size})) AS phase",
    )
    overlap = f"least(start + n_words, (phase + 1) * {phase_size}) - greatest(start, phase * {phase_size})"
    word_counts = draws_by_phase.groupBy("phase", "source").agg(
        expr(f"sum({overlap}) AS n_words")
    )
    return word_counts.withColumn(
        "share",
        expr(f"n_words / least({phase_size}, {total_words}L - phase * {phase_size})"),
    )
