"""County line parsing, totals, ranking and routing on rows built here."""

import pyspark.sql.functions as F

from tessera.plans import county
from tests.conftest import as_set, plan_text
from tests.schemas import COUNTY

# Made up for the test: three valid lines (one without a code) and invalid ones.
LINES = [
    (1, "f.csv", "d,c1,X,1,10,1"),
    (2, "f.csv", "d,c2,X,30,2"),
    (3, "f.csv", "d,c3,Y,3,10,0"),
    (4, "f.csv", "date,county,state,fips,cases,deaths"),
    (5, "f.csv", ""),
    (6, "f.csv", "d,c4,X,,NA,1"),
    (7, "f.csv", "d,c5,X"),
    (8, "f.csv", "d,c6,Y,,99999999999999999999,1"),
    (9, "f.csv", "d,c7,Y,7,+5,1"),
    (10, "f.csv", "d,c3,Y,3,10,0"),
]


def folder(tables):
    return tables({"county_lines": (LINES, COUNTY)})


def test_scan_reads_measures_from_the_end(spark, tables):
    rows = as_set(county.county_delimited_scan(spark, folder(tables)))
    assert rows == [(1, "d", "c1", "X", "1", 10, 1), (2, "d", "c2", "X", None, 30, 2),
                    (3, "d", "c3", "Y", "3", 10, 0), (10, "d", "c3", "Y", "3", 10, 0)]


def test_totals(spark, tables):
    assert as_set(county.county_state_totals(spark, folder(tables))) == [("X", 40, 3), ("Y", 20, 0)]


def test_sorted_and_one_per_cases(spark, tables):
    f = folder(tables)
    assert [tuple(r) for r in county.state_totals_sorted(spark, f).collect()] == [
        (1, "X", 40, 3), (2, "Y", 20, 0)]
    assert [tuple(r) for r in county.state_totals_one_per_cases(spark, f).collect()] == [
        (1, 40, "X", 3), (2, 20, "Y", 0)]


def test_top1_and_top3(spark, tables):
    f = folder(tables)
    assert as_set(county.county_top1_per_state(spark, f)) == [("X", "c2", 30, 2, 2), ("Y", "c3", 10, 0, 3)]
    assert as_set(county.county_top3_per_state(spark, f)) == [
        ("X", 1, "c2", 30), ("X", 2, "c1", 10), ("Y", 1, "c3", 10), ("Y", 2, "c3", 10)]


def test_top_counties_of_text_files_replace_earlier_ones(spark, tmp_path):
    lines, out = tmp_path / "lines", str(tmp_path / "out")
    lines.mkdir()
    (lines / "a.csv").write_text("d,zeta,X,1,5,0\nd,mid,X,1,5,0\n\nd,alpha,X,1,5,0\n")
    (lines / "b.csv").write_text("d,beta,X,1,5,0\ndate,county,state,code,cases,deaths\nd,low,X,1,4,0\n")
    want = [("X", 1, "alpha", 5), ("X", 2, "beta", 5), ("X", 3, "mid", 5)]
    assert as_set(county.county_top_n_per_state(spark, str(lines), out)) == want
    (lines / "c.csv").write_text("d,new,Y,1,1,0\n")
    assert as_set(county.county_top_n_per_state(spark, str(lines), out)) == [*want, ("Y", 1, "new", 1)]
    newest = spark.read.text(f"{out}/version=1")
    assert as_set(newest) == [("X\talpha\t5",), ("X\tbeta\t5",), ("X\tmid\t5",), ("Y\tnew\t1",)]


def test_secondary_sort_order(spark, tables):
    got = [tuple(r) for r in county.county_secondary_sort(spark, folder(tables)).collect()]
    assert got == [("X", 1, "c2", 30, 2, 2), ("X", 2, "c1", 10, 1, 1),
                   ("Y", 1, "c3", 10, 0, 3), ("Y", 2, "c3", 10, 0, 10)]


def test_routing(spark, tables):
    rows = [(1, "f", "d,a,Avenmoor,1,1,1"), (2, "f", "d,b,Eskerra,1,1,1"), (3, "f", "d,c,avenmoor,1,1,1"),
            (4, "f", "bad")]
    f = tables({"county_lines": (rows, COUNTY)})
    got = as_set(county.county_partition_by_state(spark, f).select("line_id", "bucket"))
    assert got == [(1, 0), (2, 4), (3, 5)]


def test_top3_plan_limits_before_shuffle(spark, data_root):
    rows = county.county_rows(spark.read.parquet(f"{data_root}/sf0.001/county_lines.parquet"))
    from tessera.operators.ranking import top_n_per_group
    plan = plan_text(top_n_per_group(rows, ["state"], [F.col("cases").desc()], 3))
    assert "WindowGroupLimit" in plan


def test_counters_are_printed_and_stored(spark, tmp_path, capsys):
    from tessera.sources.tables import report_counters
    report_counters(spark, str(tmp_path / "c"), "scan", {"valid": 4, "invalid": 6})
    assert "scan: valid=4 invalid=6" in capsys.readouterr().out
    assert as_set(spark.read.parquet(str(tmp_path / "c"))) == [("scan", "invalid", 6), ("scan", "valid", 4)]
