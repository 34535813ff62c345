"""Tests that the rollup counts listeners using a partition count that scales with the number of plays."""

import re

from tests.busy_tables import write_dense_tables
from tests.support import physical_plan
from tunemill.operators.joins import estimate_fanout_partitions
from tunemill.plans.kpis import genre_kpi_rollup


def test_listeners_are_not_shuffled_once_per_grouping_set(spark, tmp_path):
    plan = physical_plan(genre_kpi_rollup(spark, write_dense_tables(tmp_path)))
    (exchange,) = re.findall("Exchange .*", re.split("Generate|Expand", plan)[0])
    assert "user_id" not in exchange


def test_partition_count_scales_linearly_with_row_count(spark):
    assert estimate_fanout_partitions(
        spark.range(2**33)
    ) == 2 * estimate_fanout_partitions(spark.range(2**32))
