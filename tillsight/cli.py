"""Command-line interface: list or run jobs, query a store with SQL, and import or generate a store."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tillsight.functions.draws import DEFAULT_SEED
from tillsight.operators.synthetic import generate_customers, generate_products
from tillsight.plans.catalog import discover_jobs, writes_outputs, stores_result
from tillsight.plans.synthetic import publish_load_test_store
from tillsight.session import get_session
from tillsight.sources.csv_files import write_csv
from tillsight.sources.store import STORE_TABLES, import_store, register_views
from tillsight.sources.tables import replace_table


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = get_session()
    job = discover_jobs()[options.job]
    result = (
        job(spark, options.data, options.output)
        if writes_outputs(job)
        else job(spark, options.data)
    )
    if options.output is None or stores_result(job):
        result.show(options.show, truncate=False)
    elif options.format == "csv":
        write_csv(result, f"{options.output}/{options.job}")
    else:
        replace_table(result, options.output, options.job)


def _run_sql(options: argparse.Namespace) -> None:
    spark = get_session()
    register_views(spark, options.data)
    spark.sql(options.statement).show(options.show, truncate=False)


def _import_store(options: argparse.Namespace) -> None:
    paths = {name: getattr(options, name) for name in STORE_TABLES}
    import_store(get_session(), paths, options.output, "\r\n" if options.crlf else "\n")


def _generate_store(options: argparse.Namespace) -> None:
    spark = get_session()
    customers = generate_customers(spark, options.customers, seed=options.seed)
    products = generate_products(spark, options.products, seed=options.seed)
    publish_load_test_store(
        customers, products, options.payments, options.output, options.seed
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Retail payment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or catalog:<database>",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from `tillsight list`",
    )
    run_parser.add_argument(
        "--output",
        help="folder for the job's outputs; earlier outputs of the job are replaced",
    )
    run_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="of the stored result rows",
    )
    run_parser.set_defaults(action=_run_job)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser],
        help="run a statement on payments, customers and products",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_run_sql)

    import_parser = subparsers.add_parser(
        "import", help="publish a store from CSV files"
    )
    import_parser.add_argument("--output", required=True, help="folder for the store")
    for name in STORE_TABLES:
        import_parser.add_argument(
            f"--{name}",
            required=True,
            metavar="CSV",
            help=f"file or folder of the {name}",
        )
    import_parser.add_argument(
        "--crlf", action="store_true", help="the files have Windows line ends"
    )
    import_parser.set_defaults(action=_import_store)

    generate_parser = subparsers.add_parser(
        "generate", help="generate a store with planted fraud"
    )
    generate_parser.add_argument("--output", required=True, help="folder for the store")
    generate_parser.add_argument("--payments", type=int, default=50_000)
    generate_parser.add_argument("--customers", type=int, default=3000)
    generate_parser.add_argument("--products", type=int, default=200)
    generate_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    generate_parser.set_defaults(action=_generate_store)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    options.action(options)
