"""Command-line interface: ``python -m postsift JOB DATA_DIR [options]``.

Each job in ``postsift.plans`` is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from postsift import plans
from postsift.operators.encoders import Encoder
from postsift.operators.keyword_search import Weights
from postsift.operators.transformer import TransformerEncoder
from postsift.plans.streams import Pace
from postsift.session import create_session

# Maps a job parameter's type annotation to its add_argument() keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[float]: {"nargs": "+", "type": float},
    Weights: {"type": json.loads, "metavar": "JSON"},
}


def discover_jobs() -> dict[str, Callable]:
    """Return the public DataFrame-returning functions in ``postsift.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name != "inputs" and not module_info.name.endswith("_sql"):
            module = import_module(f"{plans.__name__}.{module_info.name}")
            for name, job in inspect.getmembers(module, inspect.isfunction):
                if job.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = job
    return jobs


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="postsift")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result", help="write the result as Parquet to this new folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the job specified on the command line, and show or write its result.

    ``offered`` maps names to the available jobs and defaults to those in ``postsift.plans``.
    """
    offered = offered or discover_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job = offered[options.pop("job")]
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postsift").setLevel(logging.INFO)
    spark = create_session()
    if "follow" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("follow"))
    if options.get("encoder"):
        options["encoder"] = TransformerEncoder(spark, options["encoder"])
    result_df = job(spark, options.pop("data_dir"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=80)


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    if param.annotation is Pace:
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--follow", metavar="INTERVAL", help="keep running, e.g. '30 seconds'"
        )
    elif param.annotation == Encoder | None:
        parser.add_argument(
            "--encoder", metavar="MODEL_DIR", help="an ONNX sentence model"
        )
    else:
        required = param.default is param.empty
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            required=required,
            default=param.default,
            help=None if required or not param.default else "default: %(default)s",
            **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
        )
