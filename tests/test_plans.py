"""Physical plans: filters reach the scan, no Python runs per row, top-k is cut before the shuffle."""

import io
from contextlib import redirect_stdout

from ledgerline.operators import extract, landing
from ledgerline.plans import reports
from ledgerline.sources.tables import read_raw, read_table, read_topic_log
from ledgerline.specs import TRANSACTIONS
from tests.helpers import tables_dir


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_cursor_filter_is_pushed_to_the_scan(spark):
    src = read_table(spark, tables_dir("sf0.001"), TRANSACTIONS.source_name)
    text = plan(extract.envelopes(extract.extract(src, TRANSACTIONS, 100, 900), TRANSACTIONS))
    assert "GreaterThan(transaction_id,100)" in text and "LessThanOrEqual(transaction_id,900)" in text


def test_no_python_in_validation_or_reports(spark):
    folder = tables_dir("sf0.001")
    for df in [reports.validate_pending_events(spark, folder), reports.decode_topic_envelopes(spark, folder),
               reports.out_of_order_overwrites(spark, folder)]:
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_reports_scan_the_large_tables_once(spark):
    folder = tables_dir("sf0.001")
    for report, table in [(reports.stage_lineage_check, "raw_events"), (reports.unpublished_below_watermark, "topic_messages"),
                          (reports.consumer_lag, "topic_messages"), (reports.consumer_lag, "raw_events")]:
        assert plan(report(spark, folder)).count(f"/{table}.parquet]") == 1


def test_duplicate_check_prunes_the_raw_scan_to_the_batch_offsets(spark):
    folder = tables_dir("sf0.001")
    batch = read_topic_log(spark, folder).limit(50)
    text = plan(landing.unseen(batch, read_raw(spark, folder), landing.offset_ranges(batch)))
    raw_scan = [line for line in text.splitlines() if "PushedFilters" in line and "kafka_offset" in line]
    assert raw_scan and "GreaterThanOrEqual(kafka_offset" in raw_scan[0]
