"""Command-line entry for the end-to-end jobs.

    python -m clicklab prepare    --reports R.parquet --out OUT
    python -m clicklab preprocess --lines L.parquet --out OUT [--threshold 100] [--dataset-id ID] [--export-predict]
    python -m clicklab train      --examples E.parquet --out OUT [--threshold 100] [--l2 60] [--crosses]
    python -m clicklab score      --lines L.parquet --vocabulary V.parquet --weights W.parquet --out OUT
    python -m clicklab configs    --configs C.parquet --out OUT [--ids a b ...]

The session comes from the environment (settings given to ``spark-submit`` for a
script that calls ``clicklab.__main__.main``, or a local session);
``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clicklab", description="Click-model jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)

    prep = sub.add_parser("prepare", help="report lines -> TSV training and evaluation files")
    prep.add_argument("--reports", nargs="+", required=True)
    prep.add_argument("--out", required=True)

    pre = sub.add_parser("preprocess", help="example lines -> vocabulary, encoded shuffled splits")
    pre.add_argument("--lines", nargs="+", required=True)
    pre.add_argument("--out", required=True)
    pre.add_argument("--threshold", type=int, default=100)
    pre.add_argument("--dataset-id")
    pre.add_argument("--seed", type=int, default=20260302)
    pre.add_argument("--export-predict", action="store_true")

    tr = sub.add_parser("train", help="example table -> transform, model and metrics")
    tr.add_argument("--examples", required=True)
    tr.add_argument("--out", required=True)
    tr.add_argument("--threshold", type=int, default=100)
    tr.add_argument("--l2", type=float, default=60.0)
    tr.add_argument("--crosses", action="store_true")

    sc = sub.add_parser("score", help="prediction lines -> scores with a stored vocabulary and weights")
    sc.add_argument("--lines", nargs="+", required=True)
    sc.add_argument("--vocabulary", required=True)
    sc.add_argument("--weights", required=True)
    sc.add_argument("--out", required=True)

    cf = sub.add_parser("configs", help="experiment configs -> factor positions and rejected configs")
    cf.add_argument("--configs", required=True)
    cf.add_argument("--out", required=True)
    cf.add_argument("--ids", nargs="*")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"clicklab-{args.job}").getOrCreate()
    if args.job == "prepare":
        from clicklab.plans.reports import prepare_training_files_job

        prepare_training_files_job(spark, args.reports, args.out)
    elif args.job == "preprocess":
        from clicklab.plans.preprocess import preprocess_job

        preprocess_job(spark, args.lines, args.out, args.threshold, args.dataset_id, args.seed, args.export_predict)
    elif args.job == "train":
        from clicklab.operators.model import FeatureLayout
        from clicklab.plans.modeling import train_and_evaluate_job

        examples = spark.read.parquet(args.examples)
        train_and_evaluate_job(examples, args.out, args.threshold, args.l2, FeatureLayout(use_crosses=args.crosses))
    elif args.job == "score":
        from clicklab.plans.modeling import batch_score_job

        batch_score_job(spark, args.lines, args.vocabulary, args.weights, args.out)
    elif args.job == "configs":
        from clicklab.operators import factors
        from clicklab.sources.configs import read_configs

        valid = factors.validate_configs(read_configs(spark, args.configs, ids=args.ids))
        valid.write.mode("overwrite").parquet(f"{args.out}/status")
        factors.resolve_positions(valid).write.mode("overwrite").parquet(f"{args.out}/positions")


if __name__ == "__main__":
    main()
