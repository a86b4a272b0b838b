"""Command line: run postlens jobs from a scheduler.

    python -m postlens run JOB TABLES_DIR OUT          # any job of postlens.plans.jobs -> Parquet
    python -m postlens preprocess POSTS_ROOT TABLES_DIR OUT
    python -m postlens score PREPROCESSED TABLES_DIR OUT
    python -m postlens report SCORED OUT [--brand B ...] [--source S ...] [--sentiment X ...]
                              [--topic T ...] [--text REGEX] [--from DAY --to DAY]

``TABLES_DIR`` holds the ``lexicon``, ``lemmas`` and ``sentiment_labels`` tables.  The
session comes from ``spark-submit``; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postlens.operators import classifier, labels
from postlens.plans import jobs, report
from postlens.plans.preprocess import run_preprocess
from postlens.plans.score import run_score
from postlens.sources.posts import read_post_files
from postlens.sources.stage import declared_schema, read_stage_table
from postlens.sources.tables import load_profile, read_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="postlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out")
    pre = sub.add_parser("preprocess")
    pre.add_argument("posts_root")
    pre.add_argument("tables_dir")
    pre.add_argument("out")
    sco = sub.add_parser("score")
    sco.add_argument("preprocessed")
    sco.add_argument("tables_dir")
    sco.add_argument("out")
    rep = sub.add_parser("report")
    rep.add_argument("scored")
    rep.add_argument("out")
    rep.add_argument("--brand", action="append", default=[])
    rep.add_argument("--source", action="append", default=[])
    rep.add_argument("--sentiment", action="append", default=None)
    rep.add_argument("--topic", action="append", default=[])
    rep.add_argument("--text", default="")
    rep.add_argument("--from", dest="start", type=dt.date.fromisoformat)
    rep.add_argument("--to", dest="end", type=dt.date.fromisoformat)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"postlens-{args.command}").getOrCreate()
    if args.command == "run":
        getattr(jobs, args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out)
    elif args.command == "preprocess":
        result = run_preprocess(
            read_post_files(spark, args.posts_root, line_numbers=False),
            read_table(spark, args.tables_dir, "lexicon"),
            read_table(spark, args.tables_dir, "lemmas"),
            args.out,
        )
        print(result)
    elif args.command == "score":
        profile = load_profile(spark, args.tables_dir)
        pre = read_stage_table(spark, args.preprocessed, declared_schema(profile.topics))
        consensus = labels.label_consensus(read_table(spark, args.tables_dir, "sentiment_labels"))
        judged = pre.join(consensus.filter(F.col("label").isNotNull()).select("post_id", "label"), "post_id")
        model, _ = classifier.train_classifier(judged, use_tags=False)
        run_score(pre, classifier.batch_scorer(model), profile, args.out, by_brand=True)
    else:
        filters = report.ReportFilters(
            sentiments=tuple(args.sentiment) if args.sentiment is not None else None,
            sources=tuple(args.source),
            brands=tuple(args.brand),
            text_pattern=args.text,
            date_range=(args.start, args.end),
            topics=tuple(args.topic),
        )
        rows = report.report_rows(report.sentiment_report(read_stage_table(spark, args.scored), filters))
        rows.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
