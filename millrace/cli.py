"""Command-line interface: ``python -m millrace JOB DATA_DIR [--output DIR] [NAME=VALUE ...]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from types import ModuleType

from pyspark.sql import DataFrame

from millrace import plans, streaming
from millrace.errors import MillraceError
from millrace.plans.runlogs.lines import LOG_FORMAT, LOG_TIME_FORMAT
from millrace.session import build_session

log = logging.getLogger("millrace")

Job = Callable[..., DataFrame]

_ARG_PARSERS = {
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    int: int,
    float: float,
    Sequence[str]: lambda text: text.split(","),
}


def find_jobs(packages: Sequence[ModuleType] = (plans, streaming)) -> dict[str, Job]:
    """Discover jobs, keyed by name: public functions that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: value
                for name, value in vars(module).items()
                if _is_job(value, module)
            }
    return jobs


def _is_job(value: object, module: ModuleType) -> bool:
    if not inspect.isfunction(value) or value.__module__ != module.__name__:
        return False
    has_job_signature = list(inspect.signature(value).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
    return has_job_signature and not value.__name__.startswith(("_", "read_"))


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run one job. Return exit code 1 if a check fails or its source is missing."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_intermixed_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = _parse_job_arguments(job, args)
    except (KeyError, TypeError, ValueError) as error:
        parser.error(f"bad arguments for {args.job}: {error}")

    with _configure_logging(args.log_file):
        try:
            result = job(build_session(args.master), args.data_dir, **job_kwargs)
            if args.save:
                result.write.parquet(args.save)
            else:
                result.show(args.rows, truncate=40)
        except MillraceError as error:
            log.error("%s", error)
            return 1
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name:31} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="millrace",
        description="Run a job over a folder of source tables.",
        epilog="\n".join(["jobs:", *job_summaries])
        .replace("``", "")
        .replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="where the source tables lie"
    )
    parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="the job's parameters"
    )
    parser.add_argument(
        "--output", metavar="DIR", help="where the job keeps its tables and state"
    )
    parser.add_argument(
        "--save", metavar="DIR", help="store the result in this new folder"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--log-file", metavar="FILE", help="append the log to this file too"
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave out under spark-submit"
    )
    return parser


def _parse_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Parse the job's keyword arguments according to their type annotations."""
    signature = inspect.signature(job)
    job_kwargs = {"output_dir": args.output} if args.output else {}
    for setting in args.settings:
        name, raw_value = setting.split("=", 1)
        job_kwargs[name] = _ARG_PARSERS.get(signature.parameters[name].annotation, str)(
            raw_value
        )
    signature.bind(None, args.data_dir, **job_kwargs)
    return job_kwargs


@contextmanager
def _configure_logging(file: str | None) -> Iterator[None]:
    handlers = [logging.StreamHandler()]
    if file:
        handlers.append(logging.FileHandler(file, encoding="utf-8"))
    log.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(logging.Formatter(LOG_FORMAT, LOG_TIME_FORMAT))
        log.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()
