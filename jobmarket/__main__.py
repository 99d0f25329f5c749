"""Command line: build the layers from a landing area, or run one job.

    python -m jobmarket build LANDING WAREHOUSE [--prefix NAME] [--refresh]
    python -m jobmarket run JOB ROOT [--out PATH] [--show N]
    python -m jobmarket list

Submit it with ``spark-submit`` on a cluster; the session picks up the
cluster's settings (including ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse

from jobmarket.jobs import JOBS
from jobmarket.plans.pipeline import Warehouse, build_layers
from jobmarket.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="jobmarket")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="load landing files into bronze, then silver and gold")
    b.add_argument("landing")
    b.add_argument("warehouse")
    b.add_argument("--prefix", default="jobmarket")
    b.add_argument("--refresh", action="store_true", help="replace all eight silver tables")
    r = sub.add_parser("run", help="run one job over a folder of source tables")
    r.add_argument("job", choices=sorted(JOBS))
    r.add_argument("root")
    r.add_argument("--out", help="write the result as Parquet here instead of showing it")
    r.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = get_session()
    if args.command == "build":
        wh = Warehouse(spark, args.warehouse, prefix=args.prefix)
        build_layers(spark, args.landing, wh, refresh=args.refresh).show(20, truncate=False)
    else:
        df = JOBS[args.job](spark, args.root)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
