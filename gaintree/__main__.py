"""Command line: ``python -m gaintree <job> --data DIR --out DIR [--state DIR]``."""

from __future__ import annotations

import argparse
import json

from .plans import jobs
from .session import build_session

JOBS = {
    "prepare": lambda s, a: jobs.prepare_job(s, a.data, a.out, overlap=a.overlap),
    "prepare-labeled": lambda s, a: jobs.prepare_labeled_job(s, a.data, a.out),
    "prepare-holdout": lambda s, a: jobs.prepare_job(s, a.data, a.out, table="conn_holdout"),
    "train": lambda s, a: jobs.train_job(s, a.data, a.out, a.state),
    "export-counts": lambda s, a: jobs.export_counts_job(s, a.data, a.out),
    "score": lambda s, a: jobs.score_job(s, a.data, a.out),
    "train-score-conn": lambda s, a: jobs.train_score_conn_job(s, a.data, a.out, a.state),
    "text-files": lambda s, a: jobs.text_files_to_accuracy(s, a.data, a.out).first().asDict(),
    "train-pruned": lambda s, a: jobs.prune_job(s, a.data, a.out),
    "dedupe": lambda s, a: jobs.dedupe_job(s, a.data, a.out),
    "train-conn": lambda s, a: jobs.train_conn_job(s, a.data, a.out, a.state),
    "train-conn-six": lambda s, a: jobs.train_conn_job(s, a.data, a.out, a.state,
                                                       candidates=range(6)),
    "train-conn-by-sensor": lambda s, a: jobs.train_conn_job(s, a.data, a.out, a.state,
                                                             by_sensor=True),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="gaintree")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for the job's outputs")
    parser.add_argument("--state", help="folder for resumable training state")
    parser.add_argument("--overlap", default="first", choices=["first", "all"])
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args)
    if result is not None:
        print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
