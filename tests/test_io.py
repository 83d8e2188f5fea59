"""Readers and writers: rating files, prediction files, number parsing."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from support import sf_dir
from ratewise.sources.text import read_rating_file


def _write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_rating_file_drops_every_header_and_keeps_quotes(spark):
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    path = os.path.join(folder, "ratings.csv")
    _write(path, ["user_id,business_id,stars", "u1,b1,4.0", "user_id,business_id,stars",
                  "'u2',b2,3", "u1,b1,5"])
    rows = sorted(tuple(r) for r in read_rating_file(spark, path, "val").collect())
    assert rows == [("'u2'", "b2", 3.0, "val"), ("u1", "b1", 4.0, "val"), ("u1", "b1", 5.0, "val")]


def test_unparsable_rating_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    path = os.path.join(folder, "ratings.csv")
    _write(path, ["u1,b1,four"])
    with pytest.raises(Exception, match="unparsable rating"):
        read_rating_file(spark, path, "val").collect()


def test_cli_prediction_file_header_first_and_rerun_replaces(spark, duck):
    from ratewise.cli import predictions
    from ratewise.plans.baselines import PREDICTION_HEADER, prediction_lines
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    val = [f"{u},{b},{s}" for u, b, s in duck.execute(
        "SELECT user_id, business_id, stars FROM rating_pairs "
        "WHERE split = 'val' AND user_id <> 'user_id'").fetchall()]
    path = os.path.join(folder, "val.csv")
    _write(path, ["user_id,business_id,stars"] + val[:50] + ["user_id,business_id,stars"] + val[50:])
    out = os.path.join(folder, "out")
    for _ in range(2):
        scored = predictions(spark, sf_dir(), path, "boosted_trees")
        prediction_lines(scored).write.mode("overwrite").text(out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    text = "".join(open(p).read() for p in parts).splitlines()
    assert text[0] == PREDICTION_HEADER
    assert len(text) == 1 + len(val)
    assert all(len(line.split(",")) == 3 and " " not in line for line in text[1:])


def _lines(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(p).read() for p in parts).splitlines()


def test_training_matrix_lines_stay_aligned(spark):
    from ratewise.plans.predict import export_training_matrix, write_training_matrix
    matrix = export_training_matrix(spark, sf_dir("0.001"))
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    write_training_matrix(matrix, f"{folder}/x", f"{folder}/y")
    xs, ys = _lines(f"{folder}/x"), _lines(f"{folder}/y")
    rows = matrix.collect()
    assert len(xs) == len(ys) == len(rows)
    written = sorted((tuple(float(v) for v in x.split(",")), float(y)) for x, y in zip(xs, ys))
    expected = sorted((tuple(r.features), r.label) for r in rows)
    assert written == expected
    assert all(len(x.split(",")) == 10 for x in xs)


def test_ingest_writes_deduplicated_table_and_rerun_replaces(spark):
    from ratewise.plans.ingest import ingest
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    for _ in range(2):
        out = ingest(spark, sf_dir("0.001"), "businesses", f"{folder}/businesses")
    assert out.count() == out.select("business_id").distinct().count()
    raw = spark.read.parquet(f"{sf_dir('0.001')}/businesses.parquet")
    assert out.count() == raw.select("business_id").distinct().count()


def test_json_lines_source_fails_on_missing_required_field(spark):
    from ratewise.plans.ingest import clean_table
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    # Made-up records: the second lacks its review_count.
    _write(os.path.join(folder, "businesses.json"), [
        '{"business_id": "b1", "stars": 4.0, "review_count": 3}',
        '{"business_id": "b2", "stars": 3.5}'])
    with pytest.raises(Exception, match="required field review_count is NULL"):
        clean_table(spark, folder, "businesses", fmt="json").collect()


def test_json_lines_source_fails_on_malformed_record(spark):
    from ratewise.plans.ingest import clean_table
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    # Made-up records: the second line is not valid JSON.
    _write(os.path.join(folder, "businesses.json"), [
        '{"business_id": "b1", "stars": 4.0, "review_count": 3}', '{"business_id": "b2", '])
    with pytest.raises(Exception):
        clean_table(spark, folder, "businesses", fmt="json").collect()


def test_number_format_is_shortest_plain_decimal(spark):
    import random
    from ratewise.functions.columns import format_double
    rng = random.Random(5)
    values = [rng.uniform(0.5, 5.5) for _ in range(3000)]
    values += [rng.uniform(-1, 7) * 10 ** rng.randint(-3, 8) for _ in range(3000)]
    values += [4.0, 3.5, 1e7, 1e-4, -2.5e-4, 0.001, 9999999.0, 123456789.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", format_double("x").alias("s")).collect():
        if "e" not in repr(r.x):
            assert r.s == repr(r.x)
        assert float(r.s) == r.x


def test_text_file_word_count_keeps_case_and_empty_tokens(spark):
    from ratewise.plans.aggregates import text_file_word_count
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    _write(os.path.join(folder, "sample.txt"), ["a  A a", "b"])
    got = {r.word: r.n for r in text_file_word_count(spark, folder).collect()}
    assert got == {"a": 2, "A": 1, "": 1, "b": 1}


def test_latest_per_key_keeps_the_newest_record(spark):
    from ratewise.sources.tables import latest_per_key
    df = spark.createDataFrame([("b1", 1, "old"), ("b1", 3, "new"), ("b2", 2, "only"), ("b1", 2, "mid")],
                               "k string, t int, v string")
    assert sorted(tuple(r) for r in latest_per_key(df, "k", "t").collect()) == [
        ("b1", 3, "new"), ("b2", 2, "only")]
    assert sorted(tuple(r) for r in latest_per_key(df, "k").collect()) == [
        ("b1", 3, "new"), ("b2", 2, "only")]


def test_write_predictions_header_first(spark):
    from ratewise.sources.sinks import write_predictions
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    preds = spark.createDataFrame([("u1", "b1", 5.7), ("u2", "b2", 0.0001)],
                                  "user_id string, business_id string, prediction double")
    write_predictions(preds, f"{folder}/out")
    assert _lines(f"{folder}/out")[0] == "user_id, business_id, prediction"
    assert sorted(_lines(f"{folder}/out")[1:]) == ["u1,b1,5.7", "u2,b2,0.0001"]


def test_command_line_ingest_runs_as_a_program(spark):
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="run-io-", dir="/tmp")
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run(
        [sys.executable, "-m", "ratewise.cli", "ingest", "--input", sf_dir("0.001"),
         "--table", "checkins", "--output", f"{folder}/checkins"],
        env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    out = spark.read.parquet(f"{folder}/checkins")
    assert out.count() == out.select("business_id").distinct().count() > 0


@pytest.mark.parametrize("lines, ratings", [
    (["user_id,business_id", "u1,b1", "user_id,business_id", "u2,b2"], [None, None]),
    (["u1,b1,4", "user_id,business_id,stars", "u2,b2,"], [4.0, None]),
    (["u1,b1,4.0,x", "u2,b2,,"], [4.0, None]),
])
def test_rating_file_may_lack_ratings_or_have_more_fields(spark, tmp_path, lines, ratings):
    path = tmp_path / "pairs.csv"
    path.write_text("\n".join(lines) + "\n")
    rows = sorted(read_rating_file(spark, str(path), "val").collect())
    assert [(r.user_id, r.business_id, r.stars) for r in rows] == [
        ("u1", "b1", ratings[0]), ("u2", "b2", ratings[1])]


def test_only_decimal_numbers_parse(spark):
    from ratewise.functions.columns import parse_double
    good = spark.createDataFrame([("4",), ("4.0",), ("-1e-3",), (" 4 ",)], "x string")
    assert [r[0] for r in good.select(parse_double("x", "number")).collect()] == [4.0, 4.0, -0.001, 4.0]
    for text in ("4d", "0x1p3", "NaN", ""):
        with pytest.raises(Exception, match="unparsable number"):
            spark.createDataFrame([(text,)], "x string").select(parse_double("x", "number")).collect()


def test_word_count_of_a_stored_text_file(spark):
    from ratewise.plans.aggregates import stored_text_word_count
    from ratewise.sources.tables import table_path
    counts = stored_text_word_count(spark, sf_dir("0.001"))
    lines = [r.value for r in spark.read.parquet(table_path(sf_dir("0.001"), "file_lines"))
             .where("file = 'sample.txt'").collect()]
    assert sum(r.n for r in counts.collect()) == len(lines) + sum(v.count(" ") for v in lines)
