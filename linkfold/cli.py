"""Command-line interface: ``python -m linkfold <job> ...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkfold import queries
from linkfold.jobs.labeling import label_table, label_text_files
from linkfold.jobs.metrics import scaling_curve
from linkfold.jobs.sweeps import (
    COMPARISON_SIZES,
    SCALING_SIZES,
    Sweep,
    compare_entry_points,
    time_scaling,
)
from linkfold.jobs.validation import cross_validate
from linkfold.operators.components import METHODS
from linkfold.plans.iteration import DEFAULT_MAX_ITERATIONS
from linkfold.sources.edge_text import read_edges
from linkfold.sources.exports import Export
from linkfold.sources.metrics_csv import write_metrics
from linkfold.sources.text import read_lines
from linkfold.streaming.jobs import EdgeFileStream
from linkfold.streaming.sources import watch_text

_FORMATS = ("text", "parquet")
_QUERY_HELPERS = ("inputs", "sql")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("linkfold").setLevel(
        logging.WARNING if arguments.quiet else logging.INFO
    )

    builder = SparkSession.builder.appName(f"linkfold {arguments.job}")
    if arguments.master:
        builder = builder.master(arguments.master)
    if arguments.shuffle_partitions:
        builder = builder.config(
            "spark.sql.shuffle.partitions", arguments.shuffle_partitions
        )
    return arguments.run(builder.getOrCreate(), arguments)


def _label(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = label_text_files if arguments.format == "text" else label_table
    labeling = job(
        spark,
        arguments.path,
        arguments.output,
        arguments.max_iterations,
        method=arguments.method,
        progress=None,
        state_folder=arguments.state_folder,
        save_every=arguments.save_every,
    )
    print(f"iterations={labeling.iterations} converged={labeling.converged}")
    return 0


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    query = _discover_queries()[arguments.name]
    output_dir = f"{arguments.output}/{arguments.name}"
    writes_files = "output" in inspect.signature(query).parameters
    options = {"output": f"{output_dir}/output"} if writes_files else {}
    result_df = query(spark, arguments.data_dir, **options)
    print(Export(spark, f"{output_dir}/result").replace(result_df.write.parquet))
    return 0


def _discover_queries() -> dict[str, Callable[..., DataFrame]]:
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.rpartition(".")[2] in _QUERY_HELPERS:
            continue
        for name, obj in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(obj)
                and obj.__module__ == module_info.name
                and name[0] != "_"
            ):
                queries_by_name[name] = obj
    return queries_by_name


def _validate(spark: SparkSession, arguments: argparse.Namespace) -> int:
    def read_input(path: str) -> DataFrame:
        return (
            read_edges(spark, path)
            if arguments.format == "text"
            else spark.read.parquet(path)
        )

    external = (
        read_input(arguments.external)
        if arguments.external
        else arguments.external_labeler
    )
    validation = cross_validate(
        read_input(arguments.edges),
        read_input(arguments.expected),
        arguments.output,
        external,
        arguments.max_iterations,
    )
    print(f"iterations={validation.main_iterations}")
    validation.report(spark).show(truncate=False)
    return 0 if validation.passed else 1


def _sweep(spark: SparkSession, arguments: argparse.Namespace) -> int:
    sweep = Sweep(
        arguments.sizes,
        arguments.edge_factor,
        arguments.max_iterations,
        arguments.seed,
        arguments.method,
    )
    arguments.measure(spark, sweep, arguments.output).show(
        len(sweep.sizes), truncate=False
    )
    return 0


def _curve(spark: SparkSession, arguments: argparse.Namespace) -> int:
    quarantine = Export(spark, f"{arguments.output}/unreadable")
    points_df = scaling_curve(read_lines(spark, arguments.path), quarantine)
    sorted_df = points_df.orderBy("num_nodes", "file_name", "line_no")
    export = Export(spark, f"{arguments.output}/curve")
    print(
        export.replace(lambda path: write_metrics(sorted_df, path, points_df.columns))
    )
    return 0


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> int:
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    job = EdgeFileStream(spark, arguments.output)
    job.start(watch_text(spark, arguments.path), **trigger).awaitTermination()
    return 0


def _sizes(text: str) -> list[int]:
    sizes = [int(size) for size in text.replace(",", " ").split()]
    if not sizes:
        raise argparse.ArgumentTypeError("give at least one size")
    return sizes


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linkfold", description="Connected components on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(name: str, help_text: str, **defaults) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--output", default="outputs", help="folder for the results"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument("--shuffle-partitions", type=int)
        subparser.add_argument(
            "--quiet", action="store_true", help="do not report progress"
        )
        subparser.set_defaults(**defaults)
        return subparser

    label = add_job(
        "label", "label the graph in text edge files or a table", run=_label
    )
    label.add_argument("path", help="a file of edges, or a folder of such files")
    label.add_argument(
        "max_iterations", nargs="?", type=int, default=DEFAULT_MAX_ITERATIONS
    )
    label.add_argument("--format", choices=_FORMATS, default="text")
    label.add_argument("--method", choices=METHODS)
    label.add_argument("--state-folder", help="save progress here, and resume from it")
    label.add_argument(
        "--save-every", type=int, default=1, help="iterations between saves"
    )

    validate = add_job(
        "validate", "cross-check labelings; fail if any differ", run=_validate
    )
    validate.add_argument("edges")
    validate.add_argument("expected", help="the expected (node, label) pairs")
    validate.add_argument("--format", choices=_FORMATS, default="text")
    validate.add_argument("--max-iterations", type=int, default=DEFAULT_MAX_ITERATIONS)
    external_group = validate.add_mutually_exclusive_group()
    external_group.add_argument(
        "--external", help="(node, label) pairs from another system"
    )
    external_group.add_argument(
        "--external-labeler",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="a function that turns the edge DataFrame into (node, label) pairs",
    )

    for name, help_text, benchmark_fn, sizes in (
        (
            "sweep",
            "time the labeling on growing random graphs",
            time_scaling,
            SCALING_SIZES,
        ),
        (
            "compare",
            "time table input against pair input",
            compare_entry_points,
            COMPARISON_SIZES,
        ),
    ):
        sweep = add_job(name, help_text, run=_sweep, measure=benchmark_fn)
        sweep.add_argument(
            "--sizes", type=_sizes, default=sizes, help="node counts, as in 10,500"
        )
        sweep.add_argument("--edge-factor", type=float, default=Sweep.edge_factor)
        sweep.add_argument("--max-iterations", type=int, default=Sweep.max_iterations)
        sweep.add_argument("--seed", type=int, default=Sweep.seed)
        sweep.add_argument("--method", choices=METHODS, default=Sweep.method)

    curve = add_job(
        "curve", "extract the scaling curve from metrics CSV files", run=_curve
    )
    curve.add_argument("path", help="a metrics CSV file, or a folder of them")

    watch = add_job(
        "watch", "load the text edge files that arrive in a folder", run=_watch
    )
    watch.add_argument("path")
    watch.add_argument(
        "--every", help='keep watching at this interval, such as "1 minute"'
    )

    builtin_queries = _discover_queries()
    query = add_job("query", "run a ready-made query and export its result", run=_query)
    query.add_argument("name", choices=builtin_queries, metavar="name")
    query.add_argument("data_dir", help="the folder that holds the Parquet tables")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in builtin_queries.items()
    )
    return parser
