"""Jobs that start from raw files or write them."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ratewise.plans import predict, raw_files, rating_files
from ratewise.sources import sinks
from ratewise.sources.text import pair_lines, parse_rating_lines, stored_lines
from support import odd_dir, sf_dir


def test_every_pair_to_score_gets_a_prediction(spark):
    rows = raw_files.predict_unrated_pair_file(spark, sf_dir()).collect()
    pairs = [(r.user_id, r.business_id) for r in pair_lines(spark, sf_dir(), split="val").collect()]
    assert sorted((r.user_id, r.business_id) for r in rows) == sorted(pairs)
    assert all(math.isfinite(r.prediction) for r in rows)
    assert len({(r.user_id, r.business_id, r.prediction) for r in rows}) == len(set(pairs))


def test_files_in_a_folder_give_one_csv_file(spark, tmp_path):
    for file in [*raw_files.RECORD_FILES.values(), "train.csv", "score.csv"]:
        lines = stored_lines(spark, sf_dir("0.001"), file).orderBy("line_no").collect()
        (tmp_path / file).write_text("".join(r.value + "\n" for r in lines))
    out = tmp_path / "out.csv"
    raw_files.predict_raw_files(spark, str(tmp_path), str(tmp_path / "score.csv"), str(out))
    parts = sorted(out.glob("part-*"))
    lines = "".join(p.read_text() for p in parts).splitlines()
    assert lines[0] == "user_id, business_id, prediction"
    assert len(lines) - 1 == parse_rating_lines(spark.read.text(str(tmp_path / "score.csv")), "val").count()


@pytest.mark.parametrize("line", ['{"business_id": "b", "stars": 4', '{"business_id": "b", "stars": 4.0}', "",
                                  '{"business_id": "b", "stars": "good", "review_count": 1}'])
def test_malformed_or_incomplete_records_fail(spark, line):
    good = '{"unknown": [1], "review_count": 3, "stars": 4.0, "hours": {"Monday": "9:0-17:0"}, "business_id": "a"}'
    frame = spark.createDataFrame([(good,)], "value string")
    first = raw_files.parse_records(frame, "businesses").first()
    assert (first.business_id, first.review_count, first.hours) == ("a", 3, {"Monday": "9:0-17:0"})
    with pytest.raises(Exception):
        raw_files.parse_records(frame.union(spark.createDataFrame([(line,)], "value string")), "businesses").collect()


def test_lines_to_score_may_have_any_fields_after_the_pair(spark):
    lines = ["user_id,business_id", "u,b", "u,b,", "u,b,4.0,x", "u,b,soon", "user_id,business_id,stars"]
    frame = spark.createDataFrame([(x,) for x in lines], "value string")
    rows = parse_rating_lines(frame, "val", rated=False).collect()
    assert [tuple(r) for r in rows] == [("u", "b", None, "val")] * 4


@pytest.mark.parametrize("folder", [sf_dir, odd_dir])
def test_no_pair_is_in_both_rating_files(spark, folder):
    rows = rating_files.split_rating_files(spark, folder()).collect()
    tables = {t: spark.read.parquet(f"{folder()}/{t}.parquet") for t in ("reviews", "reviewers", "businesses")}
    kept = tables["reviews"].join(tables["reviewers"], "user_id", "left_semi").join(
        tables["businesses"], "business_id", "left_semi").select("review_id").distinct().count()
    assert len(rows) == len({r.review_id for r in rows}) == kept
    splits = {}
    for r in rows:
        splits.setdefault((r.user_id, r.business_id), set()).add(r.split)
    assert all(len(s) == 1 for s in splits.values())
    share = sum(s == {"val"} for s in splits.values()) / len(splits)
    assert abs(share - 0.2) <= 2 / math.sqrt(len(splits))


def test_rating_files_start_with_a_header(spark, tmp_path):
    rows = rating_files.split_rating_files(spark, sf_dir("0.001"))
    rating_files.write_rating_files(rows, str(tmp_path))
    for split in ("train", "val"):
        lines = (tmp_path / f"{split}.csv").read_text().splitlines()
        want = [f"{r.user_id},{r.business_id},{r.stars}" for r in rows.where(F.col("split") == split).collect()]
        assert lines[0] == "user_id,business_id,stars" and sorted(lines[1:]) == sorted(want)


def test_a_failing_rerun_leaves_the_earlier_output(spark, tmp_path):
    path = str(tmp_path / "out")
    sinks.write_lines(spark.createDataFrame([("first",)], "value string"), path)
    with pytest.raises(Exception):
        sinks.write_lines(spark.range(3).select(F.raise_error(F.lit("broken")).cast("string").alias("value")), path)
    assert spark.read.text(path).first().value == "first"
    sinks.write_lines(spark.createDataFrame([("second",)], "value string"), path)
    assert spark.read.text(path).first().value == "second"
    assert [n for n in os.listdir(tmp_path) if n.startswith("out.before-")]


def test_ratings_of_a_file_judge_the_matrix_network(spark, monkeypatch):
    row = predict.evaluate_matrix_against_rating_file(spark, sf_dir()).first()
    assert row.n == spark.read.parquet(f"{sf_dir()}/matrix_lines.parquet").where("source = 'test_x'").count()
    assert math.isfinite(row.rmse)
    from ratewise.plans import matrix
    monkeypatch.setattr(matrix, "stored_lines", lambda *a: stored_lines(*a).where("line_no % 2 = 0"))
    with pytest.raises(ValueError, match="ratings"):
        predict.evaluate_matrix_against_rating_file(spark, sf_dir())
