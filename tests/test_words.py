"""Tokenizing, word counts, top-k and counters on rows built here."""

from datetime import datetime, timezone

import pyspark.sql.functions as F

from tessera.functions.text import single_space_tokens, whitespace_tokens
from tessera.operators.counting import count_with_counters, top_k, word_count
from tessera.plans import words
from tests.conftest import as_set
from tests.schemas import SENTENCES

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Made up for the test: plum 4, fig 3, pear 2, lime 1.
WORD_LINES = ["plum fig  plum", "fig\tpear", " lime plum ", "pear fig", "plum"]


def test_tokens_drop_empty(spark):
    df = spark.createDataFrame([(" a b ",), ("",), ("  ",), (None,), ("x\ty\u000bz w",)], "s string")
    got = [r[0] for r in df.select(whitespace_tokens("s")).collect()]
    assert got == [["a", "b"], [], [], None, ["x", "y", "z w"]]


def test_single_space_tokens_keep_tabs(spark):
    df = spark.createDataFrame([("a  b\tc ",)], "s string")
    assert df.select(single_space_tokens("s")).first()[0] == ["a", "b\tc"]


def test_word_count_fixture(spark):
    df = spark.createDataFrame([(x,) for x in WORD_LINES], "value string")
    got = dict(as_set(word_count(df, "value")))
    assert got == {"plum": 4, "fig": 3, "pear": 2, "lime": 1}


def test_top3_and_counter(spark):
    df = spark.createDataFrame([(x,) for x in WORD_LINES], "value string")
    top = top_k(word_count(df, "value"), 3, [F.col("count").desc(), F.col("word").asc()])
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [
        (1, "plum", 4), (2, "fig", 3), (3, "pear", 2)]
    counts, obs = count_with_counters(df, "value", "plum")
    counts.write.format("noop").mode("overwrite").save()
    assert obs.get == {"term_count": 4, "tokens": 10}


def test_case_is_kept_and_ties_by_code_point(spark, tables):
    rows = [(1, T0, "The the THE"), (2, T0, "b a"), (2, T0, "b a"), (3, T0, None), (4, T0, "")]
    folder = tables({"sentences": (rows, SENTENCES)})
    got = dict(as_set(words.word_count_table(spark, folder)))
    assert got == {"The": 1, "the": 1, "THE": 1, "a": 2, "b": 2}
    top = as_set(words.word_count_top3(spark, folder))
    assert top == [(1, "a", 2), (2, "b", 2), (3, "THE", 1)]


def test_exclamation_positions(spark, tables):
    folder = tables({"sentences": ([(1, T0, " x  y"), (2, T0, None)], SENTENCES)})
    got = as_set(words.exclamation_words(spark, folder))
    assert got == [(1, 1, "x", "x!!!!!!"), (1, 2, "y", "y!!!!!!")]


def test_token_count_windows_fixture(spark, tables):
    # 1,250 tokens in rows of varying length, one row repeated.
    rows, n, sid = [], 0, 0
    for size in [7, 300, 1, 0, 93, 600, 249]:
        sid += 1
        rows.append((sid, T0, " ".join(["w"] * size)))
        n += size
    rows.append((sid, T0, ""))
    assert n == 1250
    folder = tables({"sentences": (rows, SENTENCES)})
    got = as_set(words.token_count_windows(spark, folder))
    sliding = [(s, k, c) for s, k, c in got if s == "sliding"]
    assert [c for _, _, c in sliding] == [100 * k for k in range(1, 11)] + [1000, 1000]
    assert [(s, k, c) for s, k, c in got if s == "tumbling"] == [("tumbling", 1, 1000)]


def test_sample_is_repeatable(spark, data_root):
    a = as_set(words.sample_sentences(spark, f"{data_root}/sf0.01"))
    b = as_set(words.sample_sentences(spark, f"{data_root}/sf0.01"))
    n = spark.read.parquet(f"{data_root}/sf0.01/sentences.parquet").count()
    assert a == b
    assert abs(len(a) - 0.004 * n) <= 5 * (0.004 * n) ** 0.5 + 2


def test_java_split_keeps_leading_empty(spark):
    from tessera.functions.text import java_split
    df = spark.createDataFrame([(" a b ",), ("",), ("  ",), ("x",)], "s string")
    assert [r[0] for r in df.select(java_split("s")).collect()] == [["", "a", "b"], [""], [], ["x"]]


def test_sample_by_key_ignores_partitioning(spark):
    from tessera.operators.sampling import sample_by_key
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = {r.k for r in sample_by_key(df.repartition(3), ["k"], 0.05, 7).collect()}
    b = {r.k for r in sample_by_key(df.repartition(11), ["k"], 0.05, 7).collect()}
    assert a == b and abs(len(a) - 1000) <= 5 * 1000 ** 0.5


def test_cli_runs_a_job(spark, tables, capsys):
    from tessera.cli import main, resolve
    rows = [(1, T0, "b a b"), (2, T0, None)]
    folder = tables({"sentences": (rows, SENTENCES)})
    assert resolve("words.word_count_top3") is words.word_count_top3
    main(["words.word_count_top3", folder, "--show", "5"])
    out = capsys.readouterr().out
    assert "|b   |2    |" in out and "|a   |1    |" in out


def test_cli_writes_result(spark, tables, tmp_path):
    from tessera.cli import main
    folder = tables({"sentences": ([(1, T0, "x y x")], SENTENCES)})
    out = str(tmp_path / "result")
    main(["words.word_count_top3", folder, "--out", out])
    assert as_set(spark.read.parquet(out)) == [(1, "x", 2), (2, "y", 1)]
