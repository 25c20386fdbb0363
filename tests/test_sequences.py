"""Test that running aggregates computed over slices match a single ordered pass per key."""

import random

import pytest
from pyspark.sql.functions import col, desc

from linernotes.operators.sequences import (
    running_max,
    add_running_aggregates,
    previous,
    previous_values,
    total,
)
from linernotes.sources.scratch import stage
from tests.support.plain_crawl import group_by
from tests.support.rows import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "whole-table"])
def test_running_aggregates_carry_across_slice_boundaries(spark, keys):
    rng = random.Random(7)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), step, rng.randint(-9, 9))
        for step in range(60)
    ]
    rows.append(("alone", 60, 1))
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    value = col("value")
    actual_df = add_running_aggregates(
        spark.createDataFrame(rows, "key string, step int, value int"),
        keys,
        [desc("step")],
        stage_spy,
        last="is_last",
        sum=total(value),
        max=running_max(value),
        before=previous("step", "value"),
        latest=previous_values("value", 12),
    )

    expected = []
    for sequence in group_by(
        reversed(rows), lambda row: row[0] if keys else None
    ).values():
        for position, row in enumerate(sequence):
            values = [prior_row[2] for prior_row in sequence[:position]]
            aggregates = (
                (
                    sum(values),
                    max(values),
                    sequence[position - 1][1:],
                    values[::-1][:12],
                )
                if values
                else [None] * 4
            )
            expected.append((*row, *aggregates, row is sequence[-1]))
    assert_same_rows(actual_df, expected)
    assert staged_dfs[0].filter("key = 'hot'").select("_slice").distinct().count() >= 4
