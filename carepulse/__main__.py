"""Command line: run a batch job over a folder of Parquet tables.

    python -m carepulse visit-summary --data-dir /data/visits --out /data/out/run1
    python -m carepulse visit-summary --table raw_encounters --slices 32 --out /data/out/run2
    python -m carepulse quality-check --data-dir /data/visits --out /data/out/q1
    python -m carepulse apply-corrections --data-dir /data/visits --state /data/state/current

On a cluster, submit the same module file: ``spark-submit carepulse/__main__.py
visit-summary ...`` with the package shipped through ``--py-files``.

``--data-dir`` holds one Parquet dataset per table (``encounters.parquet``,
``visit_summaries.parquet``, ``encounter_corrections.parquet`` ...).
"""

from __future__ import annotations

import argparse
import sys

from carepulse.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("visit-summary", "quality-check"):
        p = sub.add_parser(name)
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--data-dir")
        if name == "visit-summary":
            source.add_argument("--table", help="read this database table; the environment says where")
            p.add_argument("--slices", type=int, default=8, help="database queries at the same time")
        p.add_argument("--out", required=True)
        p.add_argument("--percentile", type=float, default=0.99)
    p = sub.add_parser("apply-corrections")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--state", required=True, help="folder of the stored current-version table")
    p.add_argument("--keep-summary", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session(f"carepulse-{args.command}")
    if args.command == "visit-summary":
        from carepulse.plans.jobs import run_visit_summary_job
        from carepulse.sources import jdbc
        from carepulse.sources.tables import read_encounters

        raw = jdbc.read_encounters(spark, args.table, num_partitions=args.slices) if args.table else read_encounters(spark, args.data_dir)
        run_visit_summary_job(spark, raw, args.out, args.percentile)
    elif args.command == "quality-check":
        from carepulse.plans.jobs import run_quality_check_job
        from carepulse.sources.tables import read_visit_summaries

        run_quality_check_job(spark, read_visit_summaries(spark, args.data_dir), args.out, args.percentile)
    else:
        from carepulse.plans.state import CurrentVersionStore, apply_correction_batches
        from carepulse.sources.tables import read_corrections, read_encounters

        store = CurrentVersionStore(spark, args.state, keep_summary=args.keep_summary)
        store.initialize(read_encounters(spark, args.data_dir))
        commits = apply_correction_batches(store, read_corrections(spark, args.data_dir))
        last = store.last_commit()
        print(f"committed {len(commits)} versions; last batch {last.last_batch if last else None}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
