"""Run one job and write its result: ``python -m eventide JOB TABLES_DIR OUT_PATH``.

``python -m eventide --list`` prints the job names. Batch jobs read the stored
tables of ``TABLES_DIR``; live jobs run the payload stream of that folder to its
end. The result replaces the Parquet table at ``OUT_PATH``.
"""

from __future__ import annotations

import argparse
import inspect

from eventide.plans import batch, live
from eventide.plans.sinks import write_table
from eventide.session import local_session


def jobs() -> dict:
    found = {}
    for module in (batch, live):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and name not in ("run", "payload_history"):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = local_session(cores=args.cores, shuffle_partitions=args.cores)
    write_table(registry[args.job](spark, args.tables_dir), args.out_path)


if __name__ == "__main__":
    main()
