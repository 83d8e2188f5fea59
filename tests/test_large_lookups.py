"""Lookups in dimensions too large to broadcast, also on streams, and stored training rounds."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from ratewise.operators import joins
from ratewise.plans import features
from ratewise.sources.tables import read_table
from ratewise.sources.text import pair_lines, parse_pair_lines
from support import rows_of_spark, sf_dir


@pytest.fixture
def hot_keys(monkeypatch):
    """Makes keys with 20 lines hot, and notes the columns of the rows they are counted on."""
    counted, count = [], joins.hot_key_table

    def noted(facts, key, min_rows):
        table, size = count(facts, key, 20)
        counted.append((key, facts.columns, size))
        return table, size

    monkeypatch.setattr(joins, "hot_key_table", noted)
    return counted


def test_hot_keys_come_from_the_raw_lines_also_on_a_stream(spark, hot_keys, tmp_path):
    small = features.scaled_dimensions(spark, sf_dir())
    large = replace(small, user_rows=10**9, business_rows=10**9)
    lines = pair_lines(spark, sf_dir())
    want = rows_of_spark(features.attach_pair_features(lines, small))
    assert rows_of_spark(features.attach_pair_features(lines, large)) == want and not hot_keys[2:]
    assert [(key, columns) for key, columns, _ in hot_keys] == [
        ("user_id", lines.columns), ("business_id", lines.columns)]
    assert all(size > 0 for _, _, size in hot_keys)

    raw = read_table(spark, sf_dir(), "rating_pairs")
    raw.write.parquet(str(tmp_path / "in"))
    stream = parse_pair_lines(spark.readStream.schema(raw.schema).parquet(str(tmp_path / "in")))
    scored = features.attach_pair_features(stream, large, count_on=lines)
    query = (scored.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert rows_of_spark(spark.read.parquet(str(tmp_path / "out")).select(*scored.columns)) == want
