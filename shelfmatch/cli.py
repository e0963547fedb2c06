"""Command-line interface: ``python -m shelfmatch JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from shelfmatch import plans, streaming
from shelfmatch.operators.augmentation import Intensity
from shelfmatch.session import build_session
from shelfmatch.sources.versioned import save_table

Job = Callable[..., DataFrame]

_LITERAL_VALUES = {"true": True, "false": False, "none": None}


def jobs() -> dict[str, Job]:
    """Discover batch and streaming jobs: public functions that take ``(spark, data_dir, ...)``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(member) and not name.startswith("_"):
                    if list(inspect.signature(member).parameters)[:2] == [
                        "spark",
                        "data_dir",
                    ]:
                        jobs_by_name[name] = member
    return jobs_by_name


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for the ``offered`` jobs, which default to :func:`jobs`."""
    parser = argparse.ArgumentParser(
        prog="shelfmatch", description="Run one shelfmatch job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="also store the returned table here, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine only"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Mapping[str, Job] | None = None,
) -> None:
    """Run the job named in ``argv`` and print the first rows of its result."""
    options = vars(build_parser(offered).parse_args(argv))
    job, save_to, show, cores = map(
        options.pop, ("job", "save_to", "show", "local_cores")
    )
    result = job(spark or build_session(cores), options.pop("data_dir"), **options)
    if save_to:
        result = save_table(result, save_to)
    if show:
        result.show(show, truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag,
            default=default,
            help=f"default: {default}",
            **_argument_kwargs(default),
        )


def _argument_kwargs(default: object) -> dict:
    """Infer an option's ``add_argument`` keyword arguments from the type of its default."""
    if isinstance(default, Enum):
        members = {member.name.lower(): member for member in type(default)}
        return {"type": _make_choice_parser(members), "metavar": "|".join(members)}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, Mapping):
        return {"type": _intensities, "metavar": "RATING:VARIANTS:RATE,..."}
    if isinstance(default, tuple) and isinstance(default[0], Mapping):
        return _argument_kwargs(default[0]) | {"nargs": "+"}
    if isinstance(default, tuple):
        return {"type": _literal, "nargs": "+"}
    return {"type": str if default is None else type(default)}


def _make_choice_parser(choices: Mapping[str, object]) -> Callable[[str], object]:
    def parse_choice(text: str) -> object:
        if text not in choices:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choices[text]

    return parse_choice


def _intensities(text: str) -> dict[int, Intensity]:
    entries = (entry.split(":") for entry in text.split(","))
    return {
        int(rating): Intensity(int(count), float(rate))
        for rating, count, rate in entries
    }


def _literal(text: str) -> object:
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            continue
    return _LITERAL_VALUES.get(text.lower(), text)
