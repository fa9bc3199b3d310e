"""Run one job from the command line: `python -m rillwork JOB DATA_DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from rillwork.plans import discover_jobs
from rillwork.session import cluster_session, create_local_session
from rillwork.streaming.run import RunOptions


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="rillwork",
        description="Run a job on Spark.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=jobs, metavar="JOB", help="one of the jobs below")
    add("data_dir", metavar="DATA_DIR", help="the folder of the landed tables")
    add(
        "--output",
        metavar="PATH",
        help="write the result to a new Parquet folder, not the screen",
    )
    add("--local", type=int, metavar="CORES", help="run on this machine")
    add(
        "--folder",
        metavar="PATH",
        help="keep outputs and state here; the same folder resumes",
    )
    add(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, with batches this far apart",
    )
    add(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="the most input files in one batch",
    )
    add(
        "--final",
        action="store_true",
        help="no more input will come: release what is held back",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = dict(sorted((jobs or discover_jobs()).items()))
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    trigger_interval = None if args.every is None else timedelta(seconds=args.every)
    options = RunOptions(
        args.folder, trigger_interval, args.files_per_batch, args.final
    )
    is_stateful = "options" in inspect.signature(job).parameters
    if options != RunOptions() and not is_stateful:
        parser.error(
            f"{args.job} is a plain query, with no outputs or state of its own"
        )

    spark = (
        create_local_session(args.local) if args.local else cluster_session(args.job)
    )
    result = (
        job(spark, args.data_dir, options) if is_stateful else job(spark, args.data_dir)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=100)


if __name__ == "__main__":
    main()
