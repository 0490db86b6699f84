"""Streams that look up tables which change meanwhile."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

from tessera.plans.orders import receipt_stream
from tessera.plans.streams import lookup_stream
from tessera.streaming.lookups import add_rows
from tests.conftest import as_set
from tests.test_streaming import forget_commit

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def arrive(spark, landing, rows, schema):
    """Add a file of rows to the landing folder and stream the folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    return spark.readStream.schema(spark.createDataFrame([], schema).schema).parquet(landing)


def test_later_batches_see_new_counts_and_replays_old_ones(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    counts, schema = f"{out}/counts", "sentence_id long, sentence string"
    add_rows(spark.createDataFrame([("a", 5), ("b", 1), (None, 9)], "word string, count long"), counts, "word")
    first = lookup_stream(spark, arrive(spark, landing, [(1, "a b c"), (2, None)], schema), counts, out)
    assert as_set(first) == [(1, 1, "a", "count", 5), (1, 2, "b", "count", 1)]
    add_rows(spark.createDataFrame([("a", 6), ("c", 2)], "word string, count long"), counts, "word")
    both = [(1, 1, "a", "count", 5), (1, 2, "b", "count", 1), (3, 1, "c", "count", 2), (3, 2, "a", "count", 6)]
    assert as_set(lookup_stream(spark, arrive(spark, landing, [(3, "c a")], schema), counts, out)) == both
    # The second batch runs again without what it wrote, after the counts have changed once more.
    add_rows(spark.createDataFrame([("a", 7)], "word string, count long"), counts, "word")
    forget_commit(out, 1)
    os.rename(f"{out}/cells/batch_id=1", f"{out}/cells/_lost")
    again = lookup_stream(spark, arrive(spark, landing, [(4, "none")], schema), counts, out)
    assert as_set(again) == both


def test_receipts_name_the_goods_as_they_were_listed(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    listing = "goods_id string, goods_code string, goods_name string, listed_at timestamp"
    orders = spark.createDataFrame([("1", "g", "2.00"), ("1", "g", "2.00"), ("1", "x", ""), ("2", None, "3")],
                                   "order_id string, goods_id string, price string")
    # Made-up payment lines.
    pay = lambda line_id, order, ctime: (line_id, f"{line_id},t,{order},card,,{ctime},u,r,more")
    schema = "line_id long, line string"
    add_rows(spark.createDataFrame([("g", "c1", "old", None), ("g", "c2", "new", T0 + timedelta(days=1))], listing),
             f"{out}/goods", "goods_id")
    run = lambda rows: [tuple(r) for r in receipt_stream(
        spark, arrive(spark, landing, rows, schema), orders, f"{out}/goods", out).collect()]
    first = [(1, "1", "g", "2.00", "c1", "old"), (1, "1", "x", "", None, None), (2, "2", None, "3", None, None)]
    assert sorted(run([pay(1, "1", "2026-03-01 00:00:00"), pay(2, "2", "2026-03-01 00:00:00"), (3, "cut,short"),
                       pay(4, "none", "2026-03-01 00:00:00")]), key=str) == sorted(first, key=str)
    # A listing added while the stream runs counts for later payments only.
    add_rows(spark.createDataFrame([("g", "c3", "newest", T0 + timedelta(days=2)), ("x", "y", "z", T0)], listing),
             f"{out}/goods", "goods_id")
    later = [(5, "1", "g", "2.00", "c3", "newest"), (5, "1", "x", "", "y", "z"), (6, "1", "g", "2.00", None, None),
             (6, "1", "x", "", None, None), (7, "1", "g", "2.00", "c2", "new"), (7, "1", "x", "", "y", "z")]
    assert sorted(run([pay(5, "1", "2026-03-03 00:00:00"), pay(6, "1", "2026-02-30 00:00:00"),
                       pay(7, "1", "2026-03-02 23:59:59")]), key=str) == sorted(first + later, key=str)
