"""Command-line interface: ``python -m penstock <job> ...``, invoked by a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from penstock import schemas
from penstock.functions.times import WEEK
from penstock.jobs import (
    consumption,
    landing,
    onboarding,
    publish,
    recovery,
    sync,
    telemetry,
)
from penstock.jobs.coverage import report_coverage
from penstock.operators.backfill import CHUNK_DAYS
from penstock.operators.readings import HISTORY_START, LOOKBACK
from penstock.operators.registry import get_exported_points, check_onboarding
from penstock.operators.series import BUCKET_WIDTH, build_telemetry_series
from penstock.plans import (
    analytics,
    audits,
    exports,
    learning,
    registry,
    requests,
    steps,
    storage,
    streams,
)
from penstock.session import get_session, snapshot, temporary_scratch
from penstock.sinks.archives import Delivery
from penstock.sinks.layouts import CONSUMPTION_PREFIX, TELEMETRY_PREFIX
from penstock.sources.database import Database
from penstock.sources.registry import read_registry
from penstock.sources.tables import Source, Tables
from penstock.streaming.consumption import start_consumption_export
from penstock.streaming.queries import TRIGGER_INTERVAL, read_stream
from penstock.streaming.series import start_export

DB_USER_ENV_VAR = "PENSTOCK_DB_USER"
DB_PASSWORD_ENV_VAR = "PENSTOCK_DB_PASSWORD"
MART_USER_ENV_VAR = "PENSTOCK_MART_USER"
MART_PASSWORD_ENV_VAR = "PENSTOCK_MART_PASSWORD"

QUERIES = {
    name: query
    for module in (
        analytics,
        audits,
        exports,
        learning,
        registry,
        requests,
        steps,
        storage,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


OPTIONS = {
    "name": dict(choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"),
    "--source": dict(required=True, help="a folder of tables or a JDBC URL"),
    "--consumption-source": dict(
        help="a folder or JDBC URL for the mart (default: the same source)"
    ),
    "--tables": dict(required=True, dest="source", help="a folder of tables"),
    "--table-name": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="its database name",
    ),
    "--destination": dict(
        required=True, help="the folder or bucket that the receiver reads"
    ),
    "--registry": dict(
        help="the sensor list as ';' CSV or Parquet (default: the folder's sensor_registry)"
    ),
    "--fallback-registry": dict(help="the list to use if the registry has no rows"),
    "--as-of": dict(type=datetime.fromisoformat, help="the run time (default: now)"),
    "--start": dict(type=datetime.fromisoformat, help="the start of the range"),
    "--end": dict(type=datetime.fromisoformat, help="the end of the range, included"),
    "--since": dict(
        type=datetime.fromisoformat,
        default=HISTORY_START,
        help="the start (default: %(default)s)",
    ),
    "--predict-from": dict(
        type=date.fromisoformat,
        help="the first day to forecast or score (default: by --as-of)",
    ),
    "--date": dict(type=date.fromisoformat, help="only this date (default: all)"),
    "--month": dict(
        help="MM/YYYY, DD/MM/YYYY or YYYY-MM-DD (default: the previous month)"
    ),
    "--lookback": dict(
        type=hours, default=LOOKBACK, metavar="HOURS", help="default: %(default)s"
    ),
    "--lateness": dict(
        type=hours, default=LOOKBACK, metavar="HOURS", help="default: %(default)s"
    ),
    "--width": dict(
        type=minutes,
        default=BUCKET_WIDTH,
        metavar="MINUTES",
        help="of a bucket (default: %(default)s)",
    ),
    "--interval": dict(
        type=minutes,
        default=TRIGGER_INTERVAL,
        metavar="MINUTES",
        help="default: %(default)s",
    ),
    "--once": dict(action="store_true", help="handle what has arrived and stop"),
    "--days": dict(
        type=int, default=CHUNK_DAYS, help="days per chunk (default: %(default)s)"
    ),
    "--redo": dict(action="store_true", help="replace archives that are already there"),
    "--prefix": dict(help="of the file names"),
    "--equipment": dict(type=int, nargs="+", metavar="ID", help="only this equipment"),
    "--points": dict(type=int, nargs="+", metavar="ID", help="only these points"),
    "--table": dict(required=True, help="where the table is stored"),
    "--quarantine": dict(required=True, help="where rejected rows are stored"),
    "--ledger": dict(required=True, help="where the record of what was sent is stored"),
    "--history": dict(required=True, help="where the rows received so far are stored"),
    "--inbox": dict(required=True, help="the folder in which new Parquet files appear"),
    "--checkpoint": dict(required=True, help="where the stream keeps its progress"),
    "--output": dict(
        help="a new folder for the result as Parquet (default: show its first rows)"
    ),
}

_SOURCE_OPTIONS = ("--source", "--table-name")
_REGISTRY_OPTIONS = ("--registry", "--fallback-registry")
_STREAM_OPTIONS = (
    "--inbox",
    "--destination",
    "--checkpoint",
    "--interval",
    "--once",
    "--prefix",
)


def cli_command(*options: str) -> Callable:
    """Register a ``Commands`` method as a subcommand with the given options."""

    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


class Commands:
    """CLI subcommands, one method per job. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.given = args
        self.as_of = getattr(args, "as_of", None) or datetime.now()

    @cli_command(
        *_SOURCE_OPTIONS,
        *_REGISTRY_OPTIONS,
        "--destination",
        "--as-of",
        "--lookback",
        "--width",
        "--prefix",
    )
    def export_telemetry(self) -> None:
        """Export the series in the lookback window as one archive per network."""
        args = self.given
        prefix = self.given.prefix or TELEMETRY_PREFIX
        inputs = (self._source(), self._registry(), args.destination)
        _print_deliveries(
            telemetry.export_telemetry(
                *inputs, self.as_of, args.lookback, args.width, prefix
            )
        )

    @cli_command(
        *_SOURCE_OPTIONS,
        *_REGISTRY_OPTIONS,
        "--destination",
        "--since",
        "--as-of",
        "--days",
        "--width",
        "--prefix",
        "--redo",
    )
    def backfill(self) -> None:
        """Backfill a time range as one archive per network and chunk, resuming any interrupted run."""
        args = self.given
        prefix = self.given.prefix or TELEMETRY_PREFIX
        inputs = (
            self._source(),
            self._registry(),
            args.destination,
            args.since,
            self.as_of,
        )
        _print_deliveries(
            telemetry.export_backfill(
                *inputs, args.days, args.width, prefix, resume=not args.redo
            )
        )

    @cli_command(
        *_SOURCE_OPTIONS,
        *_REGISTRY_OPTIONS,
        "--destination",
        "--start",
        "--end",
        "--width",
    )
    def export_telemetry_csv(self) -> None:
        """Write the series as plain CSV, partitioned by network."""
        args = self.given
        inputs = (self._source(), self._registry())
        telemetry.export_telemetry_csv(
            *inputs, args.destination, args.start, args.end, args.width
        )

    @cli_command(*_SOURCE_OPTIONS, "--destination", "--as-of", "--month", "--prefix")
    def export_consumption(self) -> None:
        """Export one reference date from the consumption mart."""
        args = self.given
        prefix = self.given.prefix or CONSUMPTION_PREFIX
        _print_deliveries(
            [
                consumption.export_consumption(
                    self._source(), args.destination, self.as_of, args.month, prefix
                )
            ]
        )

    @cli_command("--tables", "--destination", "--output")
    def export_requests(self) -> None:
        """Export every requested reference date and report each request's status."""
        tables = self._tables()
        destination = self.given.destination
        result = consumption.export_requested_consumption(
            tables, tables.consumption_requests(), destination
        )
        _print_deliveries(result.deliveries)
        self._emit(result.requests)

    @cli_command(*_SOURCE_OPTIONS, "--destination", "--date")
    def export_consumption_csv(self) -> None:
        """Write the consumption mart as plain CSV, partitioned by reference date."""
        consumption.export_consumption_csv(
            self._source(), self.given.destination, self.given.date
        )

    @cli_command(
        *_SOURCE_OPTIONS,
        "--consumption-source",
        *_REGISTRY_OPTIONS,
        "--destination",
        "--as-of",
        "--lookback",
        "--output",
    )
    def publish(self) -> None:
        """Export telemetry and consumption to one destination and list the deliveries."""
        args, mart = self.given, None
        if args.consumption_source:
            mart = self._open(
                args.consumption_source, MART_USER_ENV_VAR, MART_PASSWORD_ENV_VAR
            )
        inputs = (self._source(), self._registry(), args.destination, self.as_of)
        self._emit(
            publish.publish(*inputs, consumption_source=mart, lookback=args.lookback)
        )

    @cli_command("--tables", *_REGISTRY_OPTIONS, "--destination", "--ledger", "--as-of")
    def catch_up(self) -> None:
        """Resend the buckets with readings that no logged run delivered."""
        tables, args = self._tables(), self.given
        inputs = (tables.measurements(), self._exported(), tables.export_runs())
        _print_deliveries(
            recovery.catch_up(*inputs, args.destination, args.ledger, self.as_of)
        )

    @cli_command("--tables", "--destination", "--ledger", "--width", "--output")
    def onboard(self) -> None:
        """Backfill history for sensors newly added to the downloaded sensor lists."""
        tables, args = self._tables(), self.given
        inputs = (tables, tables.registry_files(), args.destination, args.ledger)
        result = onboarding.deliver_new_sensors(*inputs, args.width)
        _print_deliveries(result.deliveries)
        self._emit(result.sensors)

    @cli_command(
        *_SOURCE_OPTIONS,
        *_REGISTRY_OPTIONS,
        "--destination",
        "--start",
        "--end",
        "--width",
        "--output",
    )
    def reconcile(self) -> None:
        """List the buckets that are missing or have mismatched values in the delivered archives."""
        args = self.given
        exported_points = snapshot(self._exported())
        series = build_telemetry_series(
            self._source().measurements(args.start, args.end, exported_points),
            exported_points,
            args.width,
        )
        first_bucket = args.start and args.start - args.width
        self._emit(
            recovery.reconcile(
                series, args.destination, start=first_bucket, end=args.end
            ).differences
        )

    @cli_command(
        *_SOURCE_OPTIONS, "--since", "--as-of", "--equipment", "--points", "--output"
    )
    def coverage(self) -> None:
        """Report the first and last reading of each point."""
        args = self.given
        report = report_coverage(
            self._source(), args.since, self.as_of, args.equipment, args.points
        )
        self._emit(report.orderBy("position"))

    @cli_command(
        *_SOURCE_OPTIONS, *_REGISTRY_OPTIONS, "--as-of", "--lookback", "--output"
    )
    def check_sensors(self) -> None:
        """Check that each registry entry is well formed, exists and collects data."""
        source = self._source()
        tables = (
            source.points(),
            source.equipment(),
            source.measurements(None, self.as_of),
        )
        self._emit(
            check_onboarding(self._registry(), *tables, self.as_of, self.given.lookback)
        )

    @cli_command(*_SOURCE_OPTIONS, "--since", "--as-of", "--output")
    def extract(self) -> None:
        """Extract the readings with their point and equipment."""
        self._emit(
            landing.extract_readings(self._source(), self.given.since, self.as_of)
        )

    @cli_command(
        *_SOURCE_OPTIONS,
        "--table",
        "--since",
        "--as-of",
        "--equipment",
        "--points",
        "--output",
    )
    def sync(self) -> None:
        """Incrementally load the selected points' readings into a stored table and report their coverage."""
        args = self.given
        id_filters = (args.equipment, args.points)
        self._emit(
            sync.sync_readings(
                self._source(), args.table, self.as_of, *id_filters, args.since
            )
        )

    @cli_command(*_SOURCE_OPTIONS, "--table", "--quarantine", "--date")
    def land_telemetry(self) -> None:
        """Store the readings partitioned by day and quarantine invalid rows."""
        landing.land_telemetry(
            self._source(), self.given.table, self.given.quarantine, self.given.date
        )

    @cli_command(*_SOURCE_OPTIONS, "--table", "--quarantine", "--date")
    def land_consumption(self) -> None:
        """Store the consumption mart partitioned by reference date and quarantine incomplete rows."""
        landing.land_consumption(
            self._source(), self.given.table, self.given.quarantine, self.given.date
        )

    @cli_command(
        *_SOURCE_OPTIONS, *_REGISTRY_OPTIONS, *_STREAM_OPTIONS, "--lateness", "--width"
    )
    def stream_telemetry(self) -> None:
        """Continuously export each network's changed buckets."""
        args = self.given
        prefix = self.given.prefix or TELEMETRY_PREFIX
        inputs = (
            read_stream(self.spark, args.inbox, schemas.MEASUREMENTS),
            self._exported,
            args.destination,
        )
        interval = None if args.once else args.interval
        start_export(
            *inputs, args.checkpoint, interval, args.lateness, args.width, prefix
        ).awaitTermination()

    @cli_command(*_STREAM_OPTIONS, "--history")
    def stream_consumption(self) -> None:
        """Refresh a reference date's archive whenever rows arrive for it."""
        args = self.given
        prefix = self.given.prefix or CONSUMPTION_PREFIX
        inputs = (
            read_stream(self.spark, args.inbox, schemas.CONSUMPTION),
            args.destination,
            args.history,
        )
        interval = None if args.once else args.interval
        start_consumption_export(
            *inputs, args.checkpoint, interval, prefix
        ).awaitTermination()

    @cli_command("name", "--tables", "--since", "--as-of", "--predict-from", "--output")
    def query(self) -> None:
        """Run a predefined query. Date parameters come from the options or the current time."""
        query = QUERIES[self.given.name]
        dates = resolve_query_dates(
            self.given.since, self.as_of, self.given.predict_from
        )
        date_params = dates.keys() & inspect.signature(query).parameters.keys()
        self._emit(
            query(
                self.spark,
                self.given.source,
                **{name: dates[name] for name in date_params},
            )
        )

    def _tables(self) -> Tables:
        return Tables(self.spark, self.given.source)

    def _source(self) -> Source:
        return self._open(self.given.source, DB_USER_ENV_VAR, DB_PASSWORD_ENV_VAR)

    def _open(self, location: str, user_env_var: str, password_env_var: str) -> Source:
        if not location.startswith("jdbc:"):
            return Tables(self.spark, location)
        user = os.environ.get(user_env_var, "")
        password = os.environ.get(password_env_var, "")
        return Database(
            self.spark,
            location,
            user,
            password,
            table_names=dict(self.given.table_name),
        )

    def _registry(self) -> DataFrame:
        if not self.given.registry and self.given.source.startswith("jdbc:"):
            raise SystemExit("a database source needs --registry")
        return read_registry(
            self.spark,
            self.given.registry or self._tables().registry(),
            self.given.fallback_registry,
        )

    def _exported(self) -> DataFrame:
        source = self._source()
        return get_exported_points(
            source.points(), source.equipment(), self._registry()
        )

    def _emit(self, df: DataFrame) -> None:
        if self.given.output:
            df.write.parquet(self.given.output)
        else:
            df.show(truncate=60)


def resolve_query_dates(
    since: datetime, as_of: datetime, predict_from: date | None
) -> dict[str, date]:
    """Return all query date parameters. By default, forecast from ``as_of`` and score the two weeks before it."""
    forecast_start = predict_from or as_of.date()
    return {
        "since": since,
        "as_of": as_of,
        "first_hour": datetime.combine(forecast_start, time.min),
        "first_month": forecast_start.replace(day=1),
        "first_day": predict_from or forecast_start - 2 * WEEK,
    }


def _print_deliveries(deliveries: Iterable[Delivery]) -> None:
    for delivery in deliveries:
        row_count_text = (
            "" if delivery.row_count is None else f"{delivery.row_count} rows"
        )
        print(
            *delivery.key,
            delivery.status,
            delivery.archive or "-",
            row_count_text,
            sep="\t",
        )


def build_parser() -> argparse.ArgumentParser:
    credentials_help = (
        f"Database credentials are read from {DB_USER_ENV_VAR} and {DB_PASSWORD_ENV_VAR}, and those of a separate"
        f" consumption source from {MART_USER_ENV_VAR} and {MART_PASSWORD_ENV_VAR}."
    )
    parser = argparse.ArgumentParser(prog="penstock", epilog=credentials_help)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(job=method)
            for option in method.options:
                subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("penstock").setLevel(logging.INFO)
    with temporary_scratch():
        args.job(Commands(spark or get_session(), args))
