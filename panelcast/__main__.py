"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m panelcast features.features_regression --tables /data/landed --out /data/out/fr

The job is named ``<plan module>.<function>`` from ``panelcast.plans`` (for example
``bars.ingest_bars``, ``news.capped_headlines``, ``models.return_regression``). On a
cluster, pass the master through ``spark-submit`` and set ``spark.checkpoint.dir`` to a
shared folder; ``--checkpoint`` only applies where the session names none. ``--as-of`` and the
options after it are handed to jobs that have them; a job refuses those that it lacks.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from panelcast.session import build_session, ensure_checkpoint_dir

PLAN_MODULES = ("bars", "features", "models", "news", "streams", "studies", "training")


def resolve(job: str):
    module, _, name = job.partition(".")
    if module not in PLAN_MODULES or not name or name.startswith("_"):
        raise SystemExit(f"unknown job {job!r}; use <module>.<function>, module one of "
                         f"{', '.join(PLAN_MODULES)}")
    fn = getattr(importlib.import_module(f"panelcast.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"panelcast.plans.{module} has no job {name!r}")
    return fn


#: Options of a run that are handed to the job, with the type of each.
RUN_OPTIONS = {"as_of": dt.date.fromisoformat, "split_date": dt.date.fromisoformat, "days": int,
               "watch_list": str, "n": int, "limit": int, "k": int, "symbol": str,
               "threshold": float, "reports": str}


def run_options(fn, args: argparse.Namespace) -> dict:
    """The given run options, all of which the job must know."""
    given = {o: getattr(args, o) for o in RUN_OPTIONS if getattr(args, o) is not None}
    unknown = sorted(set(given) - set(inspect.signature(fn).parameters))
    if unknown:
        raise SystemExit(f"{args.job} does not take {', '.join(unknown)}")
    return given


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m panelcast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<plan module>.<function>, e.g. bars.ingest_bars")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="new Parquet folder for the result")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--driver-memory", default=None,
                        help="driver heap for local runs, e.g. 16g")
    parser.add_argument("--checkpoint", default=None,
                        help="checkpoint folder used only when spark.checkpoint.dir is unset")
    for name, kind in RUN_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, default=None)
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    options = run_options(fn, args)
    spark = build_session(f"panelcast-{args.job}", master=args.master,
                          driver_memory=args.driver_memory)
    if args.checkpoint:
        ensure_checkpoint_dir(spark, args.checkpoint)
    fn(spark, args.tables, **options).write.parquet(args.out)


if __name__ == "__main__":
    main()
