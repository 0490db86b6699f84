"""Jobs joining order lines with the goods dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import latest_per_key, lookup_join, shuffle_join
from tessera.operators.records import split_limited
from tessera.plans.files import PAYMENT_COLUMNS, payments_to_orc_files
from tessera.session import table, work_dir
from tessera.sources.tables import materialize
from tessera.sources.text import text_sink
from tessera.streaming.lookups import add_rows, rows_for, version_for
from tessera.streaming.runner import run_available, table_stream
from tessera.streaming.sinks import write_batch

GOODS_ORDER_JOIN_SQL = """
SELECT o.goods_id, o.order_id, o.price, g.goods_code, g.goods_name
FROM order_lines o JOIN goods g ON o.goods_id = g.goods_id
"""

ORDER_GOODS_LOOKUP_SQL = """
WITH best AS (
  SELECT goods_id, goods_code, goods_name FROM (
    SELECT *, row_number() OVER (PARTITION BY goods_id
      ORDER BY listed_at DESC NULLS LAST, goods_code DESC NULLS LAST, goods_name DESC NULLS LAST) AS r
    FROM goods) WHERE r = 1)
SELECT o.order_id, o.goods_id, o.price, b.goods_code, b.goods_name
FROM order_lines o LEFT JOIN best b ON o.goods_id = b.goods_id
"""

ORDER_JOIN_SORTED_SQL = """
SELECT o.order_id, o.goods_id, g.goods_code, g.goods_name, o.price
FROM order_lines o JOIN goods g ON o.goods_id = g.goods_id
"""


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "order_lines").select("order_id", "goods_id", "price")


def _goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "goods")


def join_goods(orders: DataFrame, goods: DataFrame) -> DataFrame:
    """Inner join on the exact goods id text; every matching pair is kept."""
    joined = shuffle_join(orders, goods.select("goods_id", "goods_code", "goods_name"), "goods_id")
    return joined.select("goods_id", "order_id", "price", "goods_code", "goods_name")


def goods_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined with goods in a shuffle join, written as text."""
    out = work_dir(spark, "goods-order-join")
    joined = materialize(spark, join_goods(_orders(spark, data_dir), _goods(spark, data_dir)),
                         f"{out}/table")
    text_sink(joined, f"{out}/text")
    return joined


def current_goods(goods: DataFrame) -> DataFrame:
    """One goods row per id: latest listing, then greatest code, then greatest name."""
    return latest_per_key(goods, "goods_id", ["listed_at", "goods_code", "goods_name"],
                          ["goods_code", "goods_name"])


def order_goods_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line enriched from the goods dimension; misses keep nulls."""
    dim = current_goods(_goods(spark, data_dir))
    enriched = lookup_join(_orders(spark, data_dir), dim, "goods_id")
    return enriched.select("order_id", "goods_id", "price", "goods_code", "goods_name")


def join_then_sort(spark: SparkSession, orders: DataFrame, goods: DataFrame, out: str) -> DataFrame:
    """Two-step flow: join to ``out/joined``, then sort by order id as text into ``out/sorted``.

    The second step reads the first step's files, so it runs only after the
    first step's write has succeeded.
    """
    join_goods(orders, goods).write.mode("errorifexists").parquet(f"{out}/joined")
    step2 = spark.read.parquet(f"{out}/joined").select(
        "order_id", "goods_id", "goods_code", "goods_name", "price")
    ordered = step2.orderBy(F.col("order_id").cast("string").asc())
    text_sink(ordered, f"{out}/sorted")
    return ordered


def order_join_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines with goods, reorder columns, sort by order id as text."""
    return join_then_sort(spark, _orders(spark, data_dir), _goods(spark, data_dir),
                          work_dir(spark, "order-join-sorted"))


ORDER_PAYMENT_RECONCILIATION_SQL = r"""
WITH l AS (SELECT order_id, trim(price, e' \t\n\r\f\x0B') AS price FROM (SELECT DISTINCT * FROM order_lines)),
a AS (SELECT order_id, count(*) AS lines,
             count(*) FILTER (NOT coalesce(regexp_full_match(price, '[0-9]{1,16}\.[0-9]{2}'), false)) AS unpriced_lines,
             sum(CASE WHEN regexp_full_match(price, '[0-9]{1,16}\.[0-9]{2}') THEN price::DECIMAL(18, 2) END) AS amount
      FROM l GROUP BY order_id),
p AS (SELECT string_split(line, ',')[3] AS order_id, count(*) AS payments
      FROM payment_lines WHERE len(string_split(line, ',')) >= 8 GROUP BY 1)
SELECT coalesce(a.order_id, p.order_id) AS order_id, coalesce(lines, 0)::BIGINT AS lines,
       coalesce(unpriced_lines, 0)::BIGINT AS unpriced_lines, coalesce(amount, 0)::DECIMAL(38, 2) AS amount,
       coalesce(payments, 0)::BIGINT AS payments
FROM a FULL JOIN p ON a.order_id = p.order_id
"""


def reconcile(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with its lines, their exact amount and its number of payments.

    ``lines`` that are equal in all columns were delivered again and count
    once; ``payments`` (``order_id``) all count.  Both sides are summed up per
    order before they meet, so neither multiplies the other.
    """
    digits = F.regexp_extract("price", r"\A[\x20\t-\r]*([0-9]{1,16}\.[0-9]{2})[\x20\t-\r]*\z", 1)
    price = F.when(digits != "", digits.try_cast("decimal(18,2)"))
    ordered = lines.select("order_id", "goods_id", "price").distinct().withColumn("amount", price).groupBy(
        "order_id").agg(F.count("*").alias("lines"), F.count_if(F.col("amount").isNull()).alias("unpriced_lines"),
                        F.sum("amount").alias("amount"))
    paid = payments.groupBy("order_id").agg(F.count("*").alias("payments"))
    none = F.lit(0).cast("bigint")
    return ordered.join(paid, "order_id", "full").select(
        "order_id", F.coalesce("lines", none).alias("lines"),
        F.coalesce("unpriced_lines", none).alias("unpriced_lines"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"),
        F.coalesce("payments", none).alias("payments"))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders against their payments; rejected payment lines are kept aside with their ids."""
    payments = payments_to_orc_files(spark, table(spark, data_dir, "payment_lines"), work_dir(spark, "reconciliation"))
    return reconcile(table(spark, data_dir, "order_lines"), payments.select("order_id"))


PAYMENT_RECEIPTS_SQL = r"""
WITH p AS (SELECT line_id, string_split(line, ',')[3] AS order_id, string_split(line, ',')[6] AS ctime
           FROM payment_lines WHERE len(string_split(line, ',')) >= 8),
t AS (SELECT line_id, order_id, CASE WHEN regexp_full_match(ctime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                                     THEN try_cast(ctime || '+00' AS TIMESTAMPTZ) END AS paid_at FROM p),
l AS (SELECT t.*, o.goods_id, o.price FROM t JOIN (SELECT DISTINCT * FROM order_lines) o ON t.order_id = o.order_id),
m AS (SELECT l.*, g.goods_code, g.goods_name, row_number() OVER (
        PARTITION BY l.line_id, l.goods_id, l.price
        ORDER BY g.listed_at DESC NULLS LAST, g.goods_code DESC NULLS LAST, g.goods_name DESC NULLS LAST) AS r
      FROM l LEFT JOIN goods g ON l.goods_id = g.goods_id AND paid_at IS NOT NULL
                              AND (g.listed_at IS NULL OR g.listed_at <= paid_at))
SELECT line_id, order_id, goods_id, price, goods_code, goods_name FROM m WHERE r = 1
"""


def itemise(payments: DataFrame, order_lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Each payment's order lines with the goods as they were listed when it was made.

    ``payments`` have ``line_id``, ``order_id`` and ``paid_at``.  The listing in
    force is the latest one that isn't after the payment; one without a date
    is older than all others.
    """
    lines = payments.join(order_lines, "order_id")
    known = listings.select(F.col("goods_id").alias("listed_id"), "listed_at", "goods_code", "goods_name")
    in_force = (F.col("goods_id") == F.col("listed_id")) & F.col("paid_at").isNotNull() & (
        F.col("listed_at").isNull() | (F.col("listed_at") <= F.col("paid_at")))
    newest = F.max_by(F.struct("goods_code", "goods_name"), F.struct("listed_at", "goods_code", "goods_name"))
    keys = ["line_id", "order_id", "goods_id", "price"]
    return lines.join(known, in_force, "left").groupBy(*keys).agg(newest.alias("goods")).select(*keys, "goods.*")


def receipt_stream(spark: SparkSession, lines: DataFrame, order_lines: DataFrame, listings: str,
                   out: str) -> DataFrame:
    """Write receipts for a stream of payment lines; return all receipts so far.

    ``listings`` is the path of a lookup table of goods (see
    :mod:`tessera.streaming.lookups`), to which rows can be added at any time.
    """
    fields = split_limited(F.col("line"), ",", len(PAYMENT_COLUMNS))
    ctime = F.col("fields")[PAYMENT_COLUMNS.index("ctime")]
    written = F.when(ctime.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.concat(ctime, F.lit(" +0000")))
    paid_at = F.try_to_timestamp(written, F.lit("yyyy-MM-dd HH:mm:ss Z"))
    payments = lines.select("line_id", fields.alias("fields")).filter(
        F.size("fields") == len(PAYMENT_COLUMNS)).select(
            "line_id", F.col("fields")[PAYMENT_COLUMNS.index("order_id")].alias("order_id"), paid_at.alias("paid_at"))
    ordered = order_lines.select("order_id", "goods_id", "price").distinct()

    def store(batch: DataFrame, batch_id: int) -> None:
        version = version_for(spark, listings, out, batch_id)
        known = rows_for(batch.join(ordered, "order_id"), listings, "goods_id", version)
        write_batch(itemise(batch, ordered, known), f"{out}/receipts", batch_id)

    run_available(payments.writeStream.foreachBatch(store), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/receipts").drop("batch_id")


def payment_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An itemised receipt for every payment in the stream of payment lines."""
    out = work_dir(spark, "payment-receipts")
    add_rows(_goods(spark, data_dir), f"{out}/listings", "goods_id")
    return receipt_stream(spark, table_stream(spark, data_dir, "payment_lines"), _orders(spark, data_dir),
                          f"{out}/listings", out)


GOODS_ORDERED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, goods_id FROM order_lines WHERE goods_id IS NOT NULL),
g AS (SELECT goods_id, count(*)::BIGINT AS n FROM b GROUP BY goods_id),
p AS (SELECT x.goods_id AS goods_a, y.goods_id AS goods_b, count(*)::BIGINT AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.goods_id < y.goods_id GROUP BY ALL)
SELECT goods_a, goods_b, orders, a.n AS orders_a, c.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (a.n::DOUBLE * c.n) AS lift
FROM p JOIN g a ON a.goods_id = goods_a JOIN g c ON c.goods_id = goods_b
"""


def ordered_together(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Every two goods that share an order, with their ``lift``: how much more often than chance would have it.

    Each order's goods are written once, without repeats.  Pairs are formed
    per order and counted in every task before the shuffle, so goods that are
    in very many orders cost one row for each partner and task.
    """
    baskets = materialize(spark, lines.filter("goods_id is not null").select("order_id", "goods_id").distinct(),
                          name="baskets")
    n_orders = baskets.agg(F.countDistinct("order_id")).first()[0]
    goods = materialize(spark, baskets.groupBy("goods_id").agg(F.count("*").alias("orders")), name="goods-orders")
    pairs = (baskets.select("order_id", F.col("goods_id").alias("goods_a"))
             .join(baskets.select("order_id", F.col("goods_id").alias("goods_b")), "order_id")
             .filter("goods_a < goods_b").groupBy("goods_a", "goods_b").agg(F.count("*").alias("orders")))
    for side in ("a", "b"):
        pairs = pairs.join(goods.select(F.col("goods_id").alias(f"goods_{side}"),
                                        F.col("orders").alias(f"orders_{side}")), f"goods_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("goods_a", "goods_b", "orders", "orders_a", "orders_b",
                        (F.col("orders").cast("double") * n_orders / by_chance).alias("lift"))


def goods_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of goods that are ordered together."""
    return ordered_together(spark, _orders(spark, data_dir))
