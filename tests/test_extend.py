"""Extension points: list expansion, Python scalars, table functions, mergeable aggregates."""

import pandas as pd
import pyspark.sql.functions as F

from tessera.operators.counting import tokens
from tessera.operators.extend import expand_list, mergeable_aggregate, register_scalar, table_function
from tests.conftest import as_set


def test_expand_list_skips_null_and_empty(spark):
    df = spark.createDataFrame([(1, [10, 11]), (2, None), (3, [])], "c int, keys array<int>")
    assert as_set(expand_list(df, "keys")) == [(1, 10), (1, 11)]


def test_python_scalar_in_sql(spark):
    register_scalar(spark, "shout", lambda s: s.str.upper() + "!", "string")
    got = spark.sql("SELECT shout(x) AS y FROM VALUES ('ab'), ('ß') AS t(x)").collect()
    assert sorted(r.y for r in got) == ["AB!", "SS!"]


def test_table_function_matches_builtin_split(spark):
    # Made-up product names.
    df = spark.createDataFrame([(1, "red  tall lamp"), (2, None), (3, "x")], "id long, name string")

    def words(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, w) for i, n in zip(batch["id"], batch["name"]) if n is not None for w in n.split()]
        return pd.DataFrame(rows, columns=["id", "word"])

    got = as_set(table_function(df, words, "id long, word string"))
    assert got == as_set(tokens(df, "name", ["id"]))


def test_mean_from_partials(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 2.0), ("b", None)], "k string, v double")
    got = as_set(mergeable_aggregate(df, ["k"], {"s": F.sum("v"), "n": F.count("v")},
                                     F.when(F.col("n") > 0, F.col("s") / F.col("n")), "mean"))
    assert got == [("a", 1.5), ("b", None)]
