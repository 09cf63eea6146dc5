"""Run tillwise's jobs from the command line."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.kmeans import SEGMENT_COUNT
from tillwise.operators.suggestions import RECOMMENDATIONS_PER_CUSTOMER
from tillwise.plans import (
    all_stages,
    etl,
    intake,
    recommending,
    refresh,
    reporting,
    segmentation,
)
from tillwise.plans.pages import CustomerPageService, UnknownCustomerError
from tillwise.plans.publishing import register_views
from tillwise.plans.reconciling import reconcile_warehouse
from tillwise.plans.upserts import upsert_customers, upsert_purchases
from tillwise.queries import all_queries
from tillwise.session import build_session
from tillwise.sources import files, synthetic
from tillwise.sources.by_day import DailyPurchases
from tillwise.sources.exports import write_export
from tillwise.sources.files import MissingTableError
from tillwise.sources.formats import FileFormat, SchemaMismatchError
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.shop import Shop
from tillwise.sources.snapshots import ChangedSnapshotError
from tillwise.sources.versions import VersionedDirectory
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.catalog import JOB_NAMES, create_job

MAX_DISPLAY_ROWS = 50
_USER_ERRORS = (
    MissingTableError,
    SchemaMismatchError,
    UnknownCustomerError,
    ChangedSnapshotError,
)

_PURCHASE_FEED_JOBS = {
    "purchases": upsert_purchases,
    "days": refresh.backfill_days,
    "spend": refresh.refresh_customer_spend,
    "interactions": refresh.refresh_interactions,
    "pairs": refresh.refresh_co_purchase_pairs,
}


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic source tables."""
    customers = synthetic.generate_customers(
        spark, args.as_of, args.customers, args.seed
    )
    products = synthetic.generate_products(spark, args.products, args.seed)
    catalogue = products.withColumnRenamed("id", "product_id")
    purchases = synthetic.generate_purchases(
        customers, catalogue, args.as_of, args.purchases, args.seed
    )
    tables = {"customers": customers, "products": products, "purchases": purchases}
    shop = Shop.write(spark, args.source, args.format, **tables)
    for name, df in shop.operational_tables().items():
        _show(f"{name}: {df.count()} rows", df.limit(2))


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the eight warehouse tables."""
    summary = etl.build_warehouse(spark, args.source, args.warehouse, args.format)
    for name, row_count in summary.source_rows.items():
        print(f"{name}: {row_count} rows")
    print("matrix: {} buyers by {} products".format(*summary.matrix_shape))
    if best_seller := summary.best_seller:
        print(
            f"best seller: {best_seller.product_name or best_seller.product_id}, {best_seller.purchase_count} lines"
        )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the current warehouse tables as views in a catalog database."""
    for name, query in register_views(spark, args.warehouse, args.database).items():
        print(f"{args.database}.{name}: {query}")


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the warehouse with the operational tables and write the mismatched keys."""
    counts = reconcile_warehouse(
        _open_shop(spark, args).sources, args.warehouse, args.output
    )
    _show("Keys by finding", counts.orderBy("table_name"))


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the superseded version markers and data directories that a retention job can delete."""
    for name in files.list_names(spark, args.tables):
        path = f"{args.tables}/{name}"
        for version in VersionedDirectory(spark, path).superseded(args.keep):
            print(version.marker, version.path, sep="\n")
        if name == refresh.DAILY_TABLE:
            for partition_dir in chain(
                *DailyPurchases(spark, path).superseded_days().values()
            ):
                print(partition_dir)


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write and display the six standard reports."""
    for report in reporting.run_reports(spark, args.warehouse).values():
        _show_report(report)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse)
    optional_tables = {
        "customer_segments": warehouse.segments,
        "recommendations": warehouse.suggestions,
    }
    tables = warehouse.read()
    tables |= {
        name: table.read() for name, table in optional_tables.items() if table.exists()
    }
    _show_report(reporting.run_sql(spark, tables, args.statement, args.title))


def _segment(spark: SparkSession, args: Namespace) -> None:
    """Cluster customers into segments and save the labels and the model."""
    result = segmentation.segment_customers(
        spark, args.warehouse, args.k, with_elbow_curve=args.elbow, with_map=args.map
    )
    _show("Segments", result.profiles.orderBy("segment"))
    if args.elbow:
        _show("Elbow curve", result.elbow_curve.orderBy("k"))


def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Rebuild recommendations for all customers and optionally export them as CSV."""
    recommendations = recommending.recommend_products(spark, args.warehouse, k=args.k)
    _show("Suggestions by method", recommendations.groupBy("method").count())
    if args.export:
        print(
            f"exported to {write_export(recommendations, args.export, datetime.now())}"
        )


def _customer(spark: SparkSession, args: Namespace) -> None:
    """Show a customer's profile, recommendations and latest purchases."""
    page_service = CustomerPageService(spark, args.warehouse)
    page = page_service.of_name(args.name)
    _show("Profile", page.card)
    _show("Suggestions", page.suggestions)
    _show("Latest purchases", page.history)
    if args.export:
        print(
            f"exported to {page_service.export(args.name, args.export, datetime.now())}"
        )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run all pipeline stages; pass the run time of an interrupted run to resume it."""
    print(f"run time: {args.run_time:%Y-%m-%dT%H:%M:%S}")
    stages = all_stages.refresh_all_stages(
        spark, args.source, args.warehouse, args.exports, args.run_time, args.format
    )
    print(f"stages run: {', '.join(stages) or 'none'}")


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on the operational tables and write the failing rows."""
    summary = intake.audit_sources(_open_shop(spark, args), args.output)
    _show("Audit", summary.orderBy("check_name"))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse raw point-of-sale lines into purchases and quarantine invalid records."""
    lines = intake.ingest_dump(
        _open_shop(spark, args).table("purchase_dump"), args.output
    )
    _show("Lines by status", lines.groupBy("status").count().orderBy("status"))


def _apply_feed(spark: SparkSession, args: Namespace) -> None:
    """Apply the change feeds to a stored table."""
    shop = _open_shop(spark, args)
    table_path = f"{args.output}/{args.table}"
    if args.table == "customers":
        upsert_customers(shop.customers, shop.table("customer_updates"), table_path)
    elif args.table == "suggestions":
        tables = (
            shop.customers,
            shop.catalogue,
            shop.purchases,
            shop.find("segment_labels"),
        )
        refresh.refresh_recommendations(*tables, shop.purchase_feed, table_path)
    else:
        _PURCHASE_FEED_JOBS[args.table](shop.purchases, shop.purchase_feed, table_path)
    print(f"{table_path} is up to date")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in INBOX/<table>."""
    output_path = f"{args.output}/{args.job}"
    job, stream = create_job(args.job, _open_shop(spark, args), args.inbox, output_path)
    job.start(stream, args.interval).awaitTermination()
    _show(args.job, job.result())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of Parquet source tables."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(args.name, result_df)


def _open_shop(spark: SparkSession, args: Namespace) -> Shop:
    return Shop(spark, args.source, args.format)


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=80)


def _show_report(report: reporting.Report) -> None:
    _show(f"{report.title}: {report.row_count} rows", report.rows)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_args: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=f"the {path_arg} folder")
        if "source" in path_args:
            subparser.add_argument(
                "--format", type=FileFormat, default="parquet", help="of the sources"
            )
        return subparser.add_argument

    add_arg = add_command("generate", _generate, "source")
    add_arg("--customers", type=_parse_positive_int, default=synthetic.CUSTOMER_COUNT)
    add_arg("--products", type=_parse_positive_int, default=synthetic.PRODUCT_COUNT)
    add_arg("--purchases", type=_parse_positive_int, default=synthetic.PURCHASE_COUNT)
    add_arg(
        "--as-of", type=date.fromisoformat, default=date.today(), help="the last day"
    )
    add_arg("--seed", type=int, default=42)

    add_command("build", _build, "source", "warehouse")
    add_command("reconcile", _reconcile, "source", "warehouse", "output")
    add_command("reports", _reports, "warehouse")

    add_arg = add_command("publish", _publish, "warehouse")
    add_arg("database")

    add_arg = add_command("superseded", _superseded, "tables")
    add_arg(
        "--keep",
        type=_parse_positive_int,
        default=2,
        help="how many full copies of each table stay",
    )

    add_arg = add_command("sql", _sql, "warehouse")
    add_arg("statement")
    add_arg("--title", default="Result")

    add_arg = add_command("segment", _segment, "warehouse")
    add_arg(
        "-k",
        type=_parse_positive_int,
        default=SEGMENT_COUNT,
        help="the number of segments",
    )
    add_arg(
        "--elbow",
        action="store_true",
        help="also store the inertia for 1 to 10 segments",
    )
    add_arg(
        "--map",
        action="store_true",
        help="also store two principal components per buyer",
    )

    add_arg = add_command("recommend", _recommend, "warehouse")
    add_arg(
        "-k",
        type=_parse_positive_int,
        default=RECOMMENDATIONS_PER_CUSTOMER,
        help="suggestions per customer",
    )
    add_arg("--export", metavar="FOLDER")

    add_arg = add_command("customer", _customer, "warehouse")
    add_arg("name", help="the customer's exact name")
    add_arg("--export", metavar="FOLDER", help="also write the suggestions as CSV")

    add_arg = add_command("refresh", _refresh, "source", "warehouse", "exports")
    add_arg("--run-time", type=datetime.fromisoformat, default=datetime.now())

    add_command("audit", _audit, "source", "output")
    add_command("ingest", _ingest, "source", "output")

    add_arg = add_command("apply-feed", _apply_feed, "source", "output")
    add_arg("table", choices=["customers", "suggestions", *_PURCHASE_FEED_JOBS])

    add_arg = add_command("stream", _stream, "source", "inbox", "output")
    add_arg("job", choices=JOB_NAMES)
    add_arg("--interval", help="keep running, with a batch every, say, '5 minutes'")

    add_arg = add_command("query", _query, "data")
    add_arg("name", choices=all_queries(), metavar="name", help="one of: %(choices)s")
    add_arg(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except _USER_ERRORS as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    return 0
