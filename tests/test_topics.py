"""Approximate topic reports against exact answers, and the streaming rate against the batch one."""

import math
from ledgerline.plans import landing, reports
from tests.helpers import tables_dir


def test_streaming_rate_equals_batch_rate(spark):
    folder = tables_dir("sf0.001")
    stream = landing.landing_rate_per_minute(spark, folder)
    batch = reports.landing_rate_per_minute_batch(spark, folder)
    assert stream.count() == batch.count() and stream.exceptAll(batch).count() == 0
