"""Command-line entry points of the main jobs.

    python -m ratewise.cli predict --input DIR [--validation CSV] --output OUT [--method M]
    python -m ratewise.cli ingest --input DIR --table NAME --output OUT
    python -m ratewise.cli compare --input DIR
    python -m ratewise.cli export-matrix --input DIR --features OUT_X --labels OUT_Y
"""

from __future__ import annotations

import argparse

from ratewise.session import build_session

METHODS = ("network", "business_network", "boosted_trees", "item_cf", "hybrid")


def predictions(spark, input_dir: str, validation: str | None, method: str):
    from ratewise.plans import predict
    from ratewise.sources.text import read_rating_file
    val = read_rating_file(spark, validation, "val") if validation else None
    if method == "network":
        return predict._output(predict.mlp_scores(predict.ten_feature_rows(spark, input_dir, val)))
    if method == "business_network":
        rows = predict.two_feature_rows(spark, input_dir, val)
        return predict._output(predict.mlp_scores(rows, epochs=2))
    if method == "boosted_trees":
        return predict._output(predict.gbt_scores(predict.ten_feature_rows(spark, input_dir, val)))
    if method == "hybrid":
        from ratewise.plans.hybrid import hybrid_scores
        return predict._output(hybrid_scores(predict.ten_feature_rows(spark, input_dir, val)))
    if method == "item_cf":
        from ratewise.models import item_cf
        from ratewise.plans.item_cf import training_ratings
        from ratewise.sources.text import pair_lines
        ratings = training_ratings(spark, input_dir)
        lines = val if val is not None else pair_lines(spark, input_dir, split="val")
        lines = lines.withColumnRenamed("business_id", "item")
        scored = item_cf.predict(ratings, item_cf.similarities(ratings), lines)
        return (lines.join(scored, ["user_id", "item"], "left")
                     .withColumnRenamed("item", "business_id")
                     .select("user_id", "business_id", "prediction"))
    raise ValueError(f"unknown method {method!r}; choose one of {METHODS}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratewise")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("predict", help="fit on training pairs, write validation predictions")
    p.add_argument("--input", required=True)
    p.add_argument("--validation")
    p.add_argument("--output", required=True)
    p.add_argument("--method", default="network", choices=METHODS)
    r = sub.add_parser("predict-raw", help="the whole job from raw JSON and CSV files")
    r.add_argument("--input", required=True, help="folder of business.json, user.json, ..., train.csv")
    r.add_argument("--score", required=True, help="file of pairs to predict")
    r.add_argument("--output", required=True)
    d = sub.add_parser("split", help="make training and validation rating files from reviews")
    d.add_argument("--input", required=True)
    d.add_argument("--output", required=True)
    i = sub.add_parser("ingest", help="clean one raw table and write it as Parquet")
    i.add_argument("--input", required=True)
    i.add_argument("--table", required=True)
    i.add_argument("--output", required=True)
    i.add_argument("--format", default="parquet", choices=("parquet", "json"))
    c = sub.add_parser("compare", help="validation RMSE of every method")
    c.add_argument("--input", required=True)
    x = sub.add_parser("export-matrix", help="write scaled training features and labels as text")
    x.add_argument("--input", required=True)
    x.add_argument("--features", required=True)
    x.add_argument("--labels", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "predict":
        from ratewise.sources.sinks import write_predictions
        write_predictions(predictions(spark, args.input, args.validation, args.method), args.output)
    elif args.command == "predict-raw":
        from ratewise.plans.raw_files import predict_raw_files
        predict_raw_files(spark, args.input, args.score, args.output)
    elif args.command == "split":
        from ratewise.plans.rating_files import split_rating_files, write_rating_files
        write_rating_files(split_rating_files(spark, args.input), args.output)
    elif args.command == "ingest":
        from ratewise.plans.ingest import ingest
        ingest(spark, args.input, args.table, args.output, args.format)
    elif args.command == "compare":
        from ratewise.plans.predict import compare_rating_models
        compare_rating_models(spark, args.input).show(truncate=False)
    elif args.command == "export-matrix":
        from ratewise.plans.predict import export_training_matrix, write_training_matrix
        write_training_matrix(export_training_matrix(spark, args.input), args.features, args.labels)


if __name__ == "__main__":
    main()
