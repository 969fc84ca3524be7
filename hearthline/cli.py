"""Command-line interface, with subcommands for each stage, the full pipeline and the predefined queries."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hearthline.errors import InvalidInputError
from hearthline.plans.chain import PipelineError, PipelineInputs, run_pipeline
from hearthline.plans.clean import run_clean
from hearthline.plans.features import run_features
from hearthline.plans.ingest import run_ingest
from hearthline.plans.outliers import run_outliers
from hearthline.plans.profile import run_profile
from hearthline.plans.rates import run_rates
from hearthline.queries import catalogue
from hearthline.schema import LISTING, SOLD
from hearthline.session import build_session
from hearthline.sources.extracts import DEFAULT_FEED, FeedConfig, month_range
from hearthline.storage.releases import new_release

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Invalid input and pipeline failures are logged and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (InvalidInputError, PipelineError) as error:
        is_input_error = isinstance(error.__cause__ or error, InvalidInputError)
        logger.error("%s", error, exc_info=not is_input_error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    data_opts = argparse.ArgumentParser(add_help=False)
    data_opts.add_argument(
        "--data", required=True, help="folder in which the stages publish their outputs"
    )
    rate_opts = argparse.ArgumentParser(add_help=False)
    rate_opts.add_argument(
        "--rates",
        required=True,
        help="headed CSV file of weekly dates and 30-year rates",
    )
    district_opts = argparse.ArgumentParser(add_help=False)
    district_opts.add_argument(
        "--districts",
        required=True,
        help="school district layer, as GeoJSON or Parquet",
    )
    feed_opts = argparse.ArgumentParser(add_help=False)
    feed_opts.add_argument(
        "--extracts", required=True, help="folder of monthly CSV extracts"
    )
    feed_opts.add_argument(
        "--first-month",
        default=DEFAULT_FEED.months[0],
        help="as yyyyMM (default: %(default)s)",
    )
    feed_opts.add_argument(
        "--last-month",
        default=DEFAULT_FEED.months[-1],
        help="as yyyyMM (default: %(default)s)",
    )
    feed_opts.add_argument(
        "--file-prefix",
        default="",
        help="what file names have in front of Listing or Sold",
    )
    feed_opts.add_argument(
        "--snake-case",
        action="store_true",
        help="the feed spells close_price as ClosePrice",
    )
    date_opts = argparse.ArgumentParser(add_help=False)
    date_opts.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further date pattern, e.g. MM/dd/yyyy",
    )
    input_opts = argparse.ArgumentParser(add_help=False)
    input_opts.add_argument(
        "--input",
        help="start from the sales in this headed CSV, not from the stage before",
    )

    parser = argparse.ArgumentParser(
        prog="hearthline", description="Residential market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, description: str, parents: list, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "ingest",
        "combine the monthly extracts into Residential listings and sales",
        [feed_opts, data_opts],
        lambda spark, args: run_ingest(
            spark, args.extracts, args.data, _feed_from_args(args), strict=args.strict
        ),
    ).add_argument(
        "--strict",
        action="store_true",
        help="fail on any absent file or required column",
    )
    add_command(
        "profile",
        "report the types, nulls and distributions of the raw sold extracts",
        [feed_opts, data_opts],
        lambda spark, args: run_profile(
            spark, args.extracts, args.data, _feed_from_args(args)
        ),
    )
    rates_parser = add_command(
        "rates",
        "add the monthly mortgage rate, if every row has one",
        [data_opts, input_opts, rate_opts, date_opts],
        _run_rates,
    )
    rates_parser.add_argument(
        "--listings", help="start from the listings in this headed CSV"
    )
    rates_parser.add_argument(
        "--output", help="publish here instead of in the data folder"
    )
    add_command(
        "clean",
        "type and flag the sales, and remove impossible ones",
        [data_opts, input_opts, date_opts],
        lambda spark, args: run_clean(
            spark, args.data, args.date_format, args.currency, args.input
        ),
    ).add_argument(
        "--currency", action="store_true", help="read text such as $1,200 as a number"
    )
    add_command(
        "features",
        "add market metrics and the school district",
        [data_opts, input_opts, district_opts],
        lambda spark, args: run_features(spark, args.data, args.districts, args.input),
    )
    add_command(
        "outliers",
        "flag outliers and publish the analysis dataset",
        [data_opts, input_opts],
        lambda spark, args: run_outliers(spark, args.data, input_csv=args.input),
    )
    chain_parser = add_command(
        "chain",
        "run all six stages",
        [feed_opts, rate_opts, district_opts, data_opts, date_opts],
        _run_chain,
    )
    chain_parser.add_argument(
        "--resume", action="store_true", help="reuse the stages that have finished"
    )
    query_parser = add_command(
        "query", "run a ready-made query on loaded Parquet tables", [], _run_query
    )
    query_parser.add_argument(
        "name", choices=sorted(catalogue()), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of the loaded tables"
    )
    query_parser.add_argument(
        "--output",
        help="publish the whole result here as CSV, instead of showing its first rows",
    )
    return parser


def _feed_from_args(args: argparse.Namespace) -> FeedConfig:
    return FeedConfig(
        month_range(args.first_month, args.last_month),
        args.file_prefix,
        args.snake_case,
    )


def _run_rates(spark: SparkSession, args: argparse.Namespace) -> None:
    csv_paths = {
        dataset: path
        for dataset, path in ((SOLD, args.input), (LISTING, args.listings))
        if path
    }
    run_rates(
        spark,
        args.data,
        args.rates,
        args.output,
        date_formats=args.date_format,
        input_csvs=csv_paths,
    )


def _run_chain(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = PipelineInputs(
        args.extracts,
        args.rates,
        args.districts,
        _feed_from_args(args),
        date_formats=args.date_format,
    )
    run_pipeline(spark, inputs, args.data, resume=args.resume)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = catalogue()[args.name](spark, args.tables)
    if args.output is None:
        result.show()
        return
    with new_release(spark, args.output) as release:
        release.write_csv(args.name, result)
    logger.info("Wrote %s", release.csv_path(args.name))
