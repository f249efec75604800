"""Command line: ``python -m starmart JOB --source DIR --target DIR``.

Jobs: ``full-load``, ``dimensions``, ``facts``, ``snapshot``, ``reports``, ``audit``,
``validate``, ``new-orders``, ``new-shipments``, ``catch-up``, ``source-load``.  ``--source`` is the folder of
operational extracts (one ``{table}.parquet`` each); ``--target`` is the warehouse or
staging folder the job writes.  The summary is printed when the job finishes.
"""

from __future__ import annotations

import argparse

from starmart.plans import catch_up, jobs, source_load
from starmart.session import build_session

JOBS = {
    "full-load": jobs.warehouse_full_load,
    "dimensions": jobs.dimension_load,
    "facts": jobs.fact_load,
    "snapshot": jobs.order_snapshot_maintenance,
    "reports": jobs.report_suite,
    "audit": jobs.integrity_audit,
    "validate": jobs.source_extract_validate,
    "new-orders": jobs.fact_order_incremental,
    "new-shipments": jobs.fact_shipment_incremental,
    "catch-up": catch_up.warehouse_catch_up,
    "source-load": source_load.operational_source_load,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True, help="folder of operational extracts")
    parser.add_argument("--target", required=True, help="warehouse or staging folder")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"starmart-{args.job}", args.master, args.checkpoint_dir)
    JOBS[args.job](spark, args.source, args.target).show(100, truncate=False)


if __name__ == "__main__":
    main()
