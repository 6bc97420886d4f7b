"""Command line: ``python -m basket_engine.cli <command> ...`` (or through
``spark-submit``). Three commands cover the usual cycle:

* ``build DATA_DIR OUT`` — validate the inputs (stop on a contract failure),
  write the advisory quality report, build and write the feature table;
* ``train DATA_DIR RUNS_DIR [--model logreg|xgb|lgbm] [--preset NAME]``
  ``[--features STORED]`` —
  train one classifier, store its pipeline and its metrics record;
* ``report METRICS_GLOB OUT_CSV`` — rank the runs of the metrics files and
  write the leaderboard.
"""

from __future__ import annotations

import argparse
import logging
import uuid

from basket_engine.operators import runs as rn
from basket_engine.operators.preprocess import FILL_STRATEGIES
from basket_engine.plans import build_jobs, checks, training
from basket_engine.session import build_session
from basket_engine.sources.metrics_files import scan_runs
from basket_engine.sources.sinks import write_single_csv
from basket_engine.sources.tables import read_features


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="basket_engine")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("data_dir")
    b.add_argument("out")
    b.add_argument("--keep-existing", action="store_true")
    t = sub.add_parser("train")
    t.add_argument("data_dir")
    t.add_argument("runs_dir")
    t.add_argument("--model", default="logreg", choices=["logreg", "xgb", "lgbm"])
    t.add_argument("--preset", default="full")
    t.add_argument("--features", help="a stored feature table, used instead of building one")
    t.add_argument("--seed", type=int, default=training.SEED)
    t.add_argument("--test-size", type=float, default=training.TEST_SIZE)
    t.add_argument("--topk", type=int, default=training.TOP_K)
    t.add_argument("--fill", default="median", choices=FILL_STRATEGIES)
    r = sub.add_parser("report")
    r.add_argument("metrics_glob")
    r.add_argument("out_csv")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()

    if args.command == "build":
        checks.data_quality_report(spark, args.data_dir, f"{args.out}_quality_report")
        build_jobs.gated_feature_build(spark, args.data_dir, args.out, args.keep_existing)
    elif args.command == "train":
        run_id = uuid.uuid4().hex[:12]
        training.run_model(spark, args.data_dir, args.model, args.preset,
                           record_dir=args.runs_dir,
                           model_dir=f"{args.runs_dir.rstrip('/')}/model_{args.model}_{run_id}",
                           features=read_features(spark, args.features) if args.features else None,
                           seed=args.seed, test_size=args.test_size, k=args.topk, fill=args.fill)
    elif args.command == "report":
        runs, rejected = scan_runs(spark, args.metrics_glob)
        for row in rejected.toLocalIterator():  # one partition at a time
            logging.warning("skipped %s: %s %s", row.file_name, row.reason, row.missing_keys or "")
        if runs.isEmpty():
            raise SystemExit("no usable metrics file")
        write_single_csv(rn.leaderboard(runs).orderBy("rank"), args.out_csv)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
