"""Test the outputs, reruns and failure recovery of jobs that write tables."""

from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col
from ladle.plans import customers, places, privacy, publishing, quality, sessions
from ladle.plans.inputs import read_events
from ladle.sources.schemas import SchemaError
from ladle.sources.stored import OutputFolder, StoredTable
from ladle.sources.tables import SourceTables
from tests.messy_shop import generate_messy_tables
from tests.support import (
    assert_rows,
    fetch_sql_rows,
    collect_tuples,
    write_file,
    write_tables,
)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull())
        )
    assert_rows(table.read(), [(0,), (1,)])
    assert_rows(table.write(spark.range(1)), [(0,)])


def test_publishing_resumes_after_failure_and_detects_source_changes(
    spark, tmp_path, monkeypatch
):
    tables = generate_messy_tables(seed=1)
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "output"
    write_attempts = []
    original_write = StoredTable.write

    def fail_on_fourth_write(table, df, **options):
        write_attempts.append(table.folder.path.rsplit("/", 1)[1])
        if len(write_attempts) == 4:
            raise RuntimeError("stopped")
        return original_write(table, df, **options)

    def publish():
        return dict(
            collect_tuples(publishing.publish_reports(spark, data_dir, output_dir))
        )

    monkeypatch.setattr(StoredTable, "write", fail_on_fourth_write)
    with pytest.raises(RuntimeError, match="stopped"):
        publish()
    row_counts = publish()
    assert write_attempts[4:] == ["site_metrics", "top_urgent_lines"]
    assert publish() == row_counts and len(write_attempts) == 6

    write_file(f"{data_dir}/lineitem.parquet", "lineitem", [])
    assert publish() == {**row_counts, "top_urgent_lines": 0}
    assert write_attempts[6:] == ["top_urgent_lines"]


def test_invalid_source_schema_aborts_publishing_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    pq.write_table(pa.table({"l_orderkey": ["text"]}), f"{data_dir}/lineitem.parquet")
    with pytest.raises(SchemaError, match="lineitem"):
        publishing.publish_reports(spark, data_dir, tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_each_distinct_event_is_loaded_or_quarantined_once(spark, tmp_path):
    event_time = datetime(2024, 3, 1, 12)
    # The invalid payloads are synthetic.
    rejection_reasons = {
        (1, None, None, None, 5): "no_time",
        (2, None, event_time, "{", 5): "no_session",
        (3, "s", event_time, '{"event":"search"', 5): "bad_payload",
        (4, "s", event_time, '[{"event":"search"}]', 5): "bad_payload",
        (5, "s", event_time, None, 5): "bad_payload",
        (6, "s", event_time, '{"event":7}', 5): "no_event",
        (7, "s", event_time, '{"Event":"search"}', 5): "no_event",
    }
    valid_event = (
        8,
        "s",
        event_time,
        '{"event":"SEARCH","query":" Jalape\\u00f1o","page":null}',
        None,
    )
    data_dir = write_tables(
        tmp_path / "data", website_activity=[valid_event, *rejection_reasons] * 2
    )
    for _ in range(2):
        loaded_df = quality.load_activity(spark, data_dir, tmp_path)
    assert_rows(
        loaded_df,
        [
            (
                8,
                "s",
                event_time,
                None,
                event_time.date(),
                "search",
                None,
                " Jalapeño",
                None,
                None,
            )
        ],
    )
    assert all("event_day=2024-03-01" in file for file in loaded_df.inputFiles())
    quarantine_df = OutputFolder(spark, tmp_path).table("activity_quarantine").read()
    assert_rows(
        quarantine_df, [(*row, reason) for row, reason in rejection_reasons.items()]
    )


def test_late_event_moves_session_to_previous_day(spark, tmp_path):
    def compute_daily_metrics(*timestamps):
        events = [(n, "s", ts, None, None) for n, ts in enumerate(timestamps)]
        data_dir = write_tables(tmp_path / "data", website_activity=events)
        return sessions.daily_site_metrics(spark, data_dir, tmp_path / "output")

    first_ts = datetime(2024, 3, 2)
    late_ts = datetime(2024, 3, 1, 23, 59)
    assert_rows(
        compute_daily_metrics(first_ts), [(date(2024, 3, 2), 1, 0.0, None, None)]
    )
    assert_rows(
        compute_daily_metrics(first_ts, late_ts),
        [(date(2024, 3, 1), 1, 60.0, None, None)],
    )


@pytest.mark.parametrize(
    "job, tables",
    [
        (quality.load_activity, ["activity", "activity_quarantine"]),
        (sessions.daily_site_metrics, ["daily_site_metrics"]),
    ],
)
def test_incremental_run_matches_full_refresh(spark, messy_dir, tmp_path, job, tables):
    events_df = read_events(spark, messy_dir)
    initial_events_df = events_df.filter(
        "event_timestamp < '2024-03-10' OR hash(event_id) > 0"
    )
    job(spark, {"website_activity": initial_events_df}, tmp_path / "stepwise")
    job(spark, messy_dir, tmp_path / "stepwise", since="2024-03-10")
    job(spark, messy_dir, tmp_path / "whole")
    for name in tables:
        incremental_table = StoredTable(spark, tmp_path / "stepwise" / name)
        full_refresh_rows = collect_tuples(
            StoredTable(spark, tmp_path / "whole" / name).read()
        )
        assert_rows(incremental_table.read(), full_refresh_rows)
        assert 0 < incremental_table.layers()[-1].rows.count() < len(full_refresh_rows)


def test_geocode_quarantine_contains_all_unlocated_rows(spark, messy_dir, tmp_path):
    audit_rows = collect_tuples(places.geocode_audit(spark, messy_dir, tmp_path))
    quarantine_df = OutputFolder(spark, tmp_path).table("geocode_quarantine").read()
    expected = [row[:3] for row in audit_rows if row[1] != "located"]
    assert_rows(quarantine_df.groupBy("source_table", "outcome").count(), expected)
    suppliers_df = quarantine_df.filter("source_table = 'supplier_info'").select(
        "supplier_id", "supplier_name", "supplier_city", "supplier_state"
    )
    assert set(collect_tuples(suppliers_df)) < set(
        fetch_sql_rows(messy_dir, "FROM supplier_info")
    )


def test_orphan_quarantine_matches_summary_counts(spark, messy_dir, tmp_path):
    summary_df = quality.broken_references(spark, messy_dir, tmp_path)
    quarantine_df = OutputFolder(spark, tmp_path).table("orphan_quarantine").read()
    assert_rows(
        quarantine_df.groupBy("link").count(),
        collect_tuples(summary_df.select("link", "orphan_rows")),
    )
    responses_df = quarantine_df.filter("link = 'survey_tag'").select(
        "customer_id", "tag_id", "is_active"
    )
    sql = "FROM customer_survey WHERE tag_id NOT IN (SELECT tag_id FROM recipe_tags)"
    assert Counter(collect_tuples(responses_df)) == Counter(
        fetch_sql_rows(messy_dir, sql)
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (places.geocode_addresses, "located_addresses"),
        (customers.customer_profile, "customer_profile"),
        (sessions.session_facts, "session_facts"),
    ],
)
def test_job_overwrites_stored_table(spark, messy_dir, tmp_path, job, table):
    stored_table = OutputFolder(spark, tmp_path).table(table)
    stored_table.write(spark.range(3))
    returned_rows = collect_tuples(job(spark, messy_dir, tmp_path))
    assert_rows(stored_table.read(), returned_rows)


@pytest.mark.parametrize("fault", ["missing", "not string"])
def test_schema_mismatch_in_single_file_aborts_publishing(spark, tmp_path, fault):
    data_dir = tmp_path / "raw data"
    tables = generate_messy_tables(seed=1)
    events = tables.pop("website_activity")
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    files = [
        data_dir / "website_activity.parquet" / f"day={n}" / "part.parquet"
        for n in range(3)
    ]
    for path in files:
        write_file(path, "website_activity", events)
    SourceTables(spark, data_dir).check_every_file("website_activity")

    invalid_table = pq.ParquetFile(files[1]).read().drop_columns("session_id")
    pq.write_table(
        (
            invalid_table
            if fault == "missing"
            else invalid_table.append_column("session_id", invalid_table[0])
        ),
        files[1],
    )
    with pytest.raises(SchemaError, match=f"day=1.*session_id.*{fault}"):
        publishing.publish_reports(spark, data_dir, tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_report_requests_apply_own_settings_and_overwrite_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        us_cities=[("HERE", "XX", (0.0, 0.0)), ("THERE", "XX", (0.0, 1.0))],
        customer_data=[(1, "Ana", "Li", None)],
        customer_address=[
            (1, 1, "here", "xx"),
            (2, 1, "here", "xx"),
            (3, 1, "there", "xx"),
        ],
        customer_survey=[(1, 1, True)],
        customer=[(1, "BUILDING"), (2, "BUILDING"), (3, "AUTOMOBILE")],
        orders=[(n, n, datetime(1995, 1, n), "5-LOW") for n in (1, 2, 3)],
        lineitem=[(n, 1, 1.0, n / 10) for n in (1, 2, 3)],
    )
    location_settings = {
        "towns": [[" Here", "XX"]],
        "anchors": {"depot": ["THERE", "XX"]},
    }
    for limit, expected_metrics in [(None, (2, 0.3)), (1, (1, 0.2))]:
        low_priority_settings = {
            "segment": "building",
            "priority": "5-low",
            "limit": limit,
        }
        requests = [
            {
                "name": "low",
                "report": "top_urgent_lines",
                "settings": low_priority_settings,
            },
            {
                "name": "near",
                "report": "affected_customers",
                "settings": location_settings,
            },
            {"name": "none", "report": "top_urgent_lines"},
        ]
        assert_rows(
            publishing.requested_reports(
                spark, data_dir, tmp_path / "output", requests
            ),
            [
                ("low", "top_urgent_lines", *expected_metrics),
                ("near", "affected_customers", 2, 2 * 69.0),
                ("none", "top_urgent_lines", 0, 0.0),
            ],
        )


@pytest.mark.parametrize(
    "bad",
    [
        {"name": "b", "report": "unheard_of"},
        {"name": "b", "report": "top_urgent_lines", "settings": {"towns": []}},
        {"name": "a", "report": "site_metrics"},
        {"name": "../b", "report": "site_metrics"},
    ],
)
def test_invalid_request_aborts_all_requests(spark, messy_dir, tmp_path, bad):
    with pytest.raises(ValueError, match="request"):
        valid_request = {"name": "a", "report": "top_urgent_lines"}
        publishing.requested_reports(spark, messy_dir, tmp_path, [valid_request, bad])
    assert not any(tmp_path.iterdir())


def test_rejected_order_lines_are_quarantined_unchanged(spark, messy_dir, tmp_path):
    for _ in range(2):
        accepted_df = quality.load_order_facts(spark, messy_dir, tmp_path)
    rejected_rows = fetch_sql_rows(
        messy_dir,
        """
        SELECT l.*, CASE WHEN o_orderkey IS NULL THEN 'no_order'
                         WHEN c_custkey IS NULL THEN 'no_customer'
                         WHEN o_orderdate IS NULL THEN 'no_date'
                         WHEN isfinite(l_extendedprice) IS NOT TRUE THEN 'no_price' END AS reason
        FROM lineitem l LEFT JOIN orders ON l_orderkey = o_orderkey
        LEFT JOIN customer ON o_custkey = c_custkey WHERE reason IS NOT NULL""",
    )
    assert len({row[-1] for row in rejected_rows}) == 4
    quarantined_rows = collect_tuples(
        StoredTable(spark, tmp_path / "order_quarantine").read()
    )
    assert Counter(map(repr, quarantined_rows)) == Counter(map(repr, rejected_rows))
    assert accepted_df.count() + len(rejected_rows) == len(
        fetch_sql_rows(messy_dir, "FROM lineitem")
    )
    assert all("order_month=" in path for path in accepted_df.inputFiles())


def test_new_json_paths_are_extracted_from_stored_payloads(spark, messy_dir, tmp_path):
    quality.payload_store(spark, messy_dir, tmp_path)
    devices_df = quality.payload_store(spark, messy_dir, tmp_path, ["device"])
    assert_rows(devices_df.select("text_value").distinct(), [("phone",), ("desktop",)])
    table = StoredTable(spark, tmp_path / "parsed_activity")
    assert len(table.versions()) == 1
    malformed_sql = (
        "SELECT event_id, IF(json_valid(event_details), NULL, event_details)"
    )
    unparsed_df = table.read().select("event_id", "unparsed_text")
    assert_rows(
        unparsed_df, fetch_sql_rows(messy_dir, f"{malformed_sql} FROM website_activity")
    )
    with pytest.raises(ValueError, match="paths"):
        quality.payload_store(spark, messy_dir, tmp_path, ["a..b"])


def test_purge_deleted_customers_is_idempotent(spark, messy_dir, tmp_path):
    first_summary = collect_tuples(
        privacy.purge_deleted_customers(spark, messy_dir, tmp_path)
    )
    tables = {}
    for name in privacy.PURGED_TABLES:
        tables[name] = StoredTable(spark, tmp_path / name).read()
        assert tables[name].schema == SourceTables(spark, messy_dir).read(name).schema
    tables["customer_data"] = SourceTables(spark, messy_dir).read("customer_data")
    expected = [
        (name, 0, 0, 0, retained_count) for name, *_, retained_count in first_summary
    ]
    assert_rows(privacy.purge_deleted_customers(spark, tables), expected)
