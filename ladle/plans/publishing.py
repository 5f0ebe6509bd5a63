"""Restartable publishing of the standard reports, with default or per-request settings."""

from __future__ import annotations

import inspect
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ladle.functions.numbers import money
from ladle.plans import reports
from ladle.sources.stored import OutputFolder
from ladle.sources.tables import Source, SourceTables, create_literal_table

# Maps each published report to the source tables it reads.
REPORT_SOURCE_TABLES = {
    reports.nearest_supplier: (
        "us_cities",
        "supplier_info",
        "customer_address",
        "customer_data",
    ),
    reports.customer_preferences: (
        "us_cities",
        "customer_address",
        "customer_survey",
        "recipe_tags",
        "customer_data",
    ),
    reports.affected_customers: (
        "us_cities",
        "customer_address",
        "customer_data",
        "customer_survey",
    ),
    reports.site_metrics: ("website_activity",),
    reports.top_urgent_lines: ("customer", "orders", "lineitem"),
}
_REPORTS_BY_NAME = {report.__name__: report for report in REPORT_SOURCE_TABLES}

DEFAULT_REQUESTS = (
    {
        "name": "machinery",
        "report": "top_urgent_lines",
        "settings": {"segment": "MACHINERY", "priority": "2-HIGH", "limit": 250},
    },
    {
        "name": "building",
        "report": "top_urgent_lines",
        "settings": {"segment": "BUILDING", "limit": None},
    },
    {
        "name": "lakeside",
        "report": "affected_customers",
        "settings": {
            "towns": [("chicago", "il"), ("gary", "in")],
            "anchors": {
                "oakland": ("OAKLAND", "CA"),
                "georgetown": ("GEORGETOWN", "KY"),
            },
        },
    },
    {"name": "usual", "report": "affected_customers"},
)


def publish_reports(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each of the five standard reports to a table and return their row counts.

    Each table is labelled with the fingerprint of its source files. Reports whose fingerprint is
    unchanged are skipped, so a rerun resumes where an interrupted run stopped.
    """
    sources = SourceTables(spark, source)
    output = OutputFolder(spark, output_dir)

    # Validate the sources and build the plans of all pending reports before the first write.
    pending, validated_tables = [], set()
    for report, table_names in REPORT_SOURCE_TABLES.items():
        table = output.table(report.__name__)
        fingerprint = sources.fingerprint(*table_names)
        latest_version = table.latest()
        if latest_version is None or latest_version.label != fingerprint:
            for name in sorted(set(table_names) - validated_tables):
                sources.check_every_file(name)
                validated_tables.add(name)
            pending.append((table, report(spark, source), fingerprint))

    for table, report_df, fingerprint in pending:
        table.write(report_df, label=fingerprint)

    counts = [
        (r.__name__, output.table(r.__name__).read().count())
        for r in REPORT_SOURCE_TABLES
    ]
    return create_literal_table(spark, counts, "report string, row_count bigint")


def requested_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    requests: Sequence[Mapping] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Write one standard report per request, with custom settings such as towns, segment or limit.

    A request has an output table ``name``, a ``report`` and optional ``settings``. All requests
    are validated before the first write. Returns each table's row count and a
    ``control_total``, the sum of its spending or distance columns.
    """
    _validate_requests(requests)
    sources = SourceTables(spark, source)
    output = OutputFolder(spark, output_dir)
    report_fns = [_REPORTS_BY_NAME[request["report"]] for request in requests]
    for table in sorted(
        {table for report in report_fns for table in REPORT_SOURCE_TABLES[report]}
    ):
        sources.check_every_file(table)
    planned_reports = [
        (
            request["name"],
            request["report"],
            report(spark, source, **request.get("settings", {})),
        )
        for request, report in zip(requests, report_fns)
    ]

    summary = []
    for name, report, report_df in planned_reports:
        written_df = output.table(name).write(report_df)
        sum_cols = [
            column
            for column in written_df.columns
            if re.search("^total_spent$|_miles$", column)
        ]
        row_count, *totals = written_df.agg(
            count("*"), *map(F.sum, map(money, sum_cols))
        ).first()
        summary.append((name, report, row_count, float(sum(filter(None, totals)))))
    schema = "request string, report string, row_count bigint, control_total double"
    return create_literal_table(spark, summary, schema)


def _validate_requests(requests: Sequence[Mapping]) -> None:
    names = [str(request.get("name", "")) for request in requests]
    for name, request in zip(names, requests):
        if not re.fullmatch(r"[^\W_][\w -]*", name) or names.count(name) > 1:
            raise ValueError(
                f"request name {name!r} is repeated or cannot name a table"
            )
        if (report := _REPORTS_BY_NAME.get(request.get("report"))) is None:
            raise ValueError(
                f"request {name}: the report must be one of {sorted(_REPORTS_BY_NAME)}"
            )
        allowed_settings = set(inspect.signature(report).parameters) - {
            "spark",
            "source",
        }
        unknown_keys = set(request.get("settings", {})) - allowed_settings
        if unknown_keys := unknown_keys | set(request) - {"name", "report", "settings"}:
            raise ValueError(f"request {name}: unknown setting {min(unknown_keys)}")
