"""Command line: run one job over a delivery folder.

    python -m autostar star_build /data/deliveries/2025-06
    python -m autostar top_states /data/deliveries/2025-06 --show 10
    python -m autostar vin_resale_history /data/deliveries/2025-06 --output /data/out/resales

Without ``--master`` the session uses the cluster configuration it is started
with (``spark-submit`` or defaults).
"""

from __future__ import annotations

import argparse
import inspect

from autostar.plans import jobs
from autostar.session import get_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="autostar", description="Run a vehicle-ownership job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding vehicle_records.parquet and the other delivered tables")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    args = parser.parse_args(argv)

    spark = get_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
