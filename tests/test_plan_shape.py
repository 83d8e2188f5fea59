"""Physical plans: feature plans stay JVM-side and never window over all rows at once."""

from __future__ import annotations

import re

import pytest

from support import sf_dir
from ratewise.plans import features, item_cf, quality


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", [features.pair_feature_rows, features.extended_pair_feature_rows,
                                  features.business_id_index, item_cf.item_top_neighbours,
                                  quality.repeated_row_report])
def test_no_python_and_no_global_window(spark, plan):
    text = physical(plan(spark, sf_dir()))
    assert "EvalPython" not in text and "MapInArrow" not in text
    for line in text.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "SinglePartition" not in text
            assert re.search(r"\], \[[^\]]+\], \[", line), f"window without partitioning: {line}"


def test_top_neighbours_limits_groups_before_the_shuffle(spark):
    text = physical(item_cf.item_top_neighbours(spark, sf_dir()))
    assert "WindowGroupLimit" in text


def test_pair_feature_scan_reads_only_needed_columns(spark):
    df = features.pair_feature_rows(spark, sf_dir())
    text = df._jdf.queryExecution().explainString(
        df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert any("struct<user_id:string,business_id:string,split:string>" in s for s in schemas)
