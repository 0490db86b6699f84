"""Jobs over the raw county case lines: parsing, state totals, ranking, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import (global_rank, position_in_group, top_n_per_group,
                                       top_one_per_group)
from tessera.operators.records import parse_county_lines
from tessera.plans.files import write_county_files
from tessera.session import table, work_dir
from tessera.sources.tables import materialize, report_counters
from tessera.sources.text import replace_text, text_scan, text_sink

# Reference SQL (DuckDB): the valid county rows.  A line is valid when it has
# five or six comma-separated fields and the last two are ASCII digit runs
# that fit BIGINT; measures are read from the end.
COUNTY_ROWS_SQL = r"""
WITH s AS (SELECT line_id, line, string_split(line, ',') AS p FROM county_lines),
t AS (SELECT line_id, line, p, len(p) AS n, p[len(p) - 1] AS c, p[len(p)] AS d FROM s)
SELECT line_id, p[1] AS date, p[2] AS county, p[3] AS state,
       CASE WHEN n = 6 AND p[4] <> '' THEN p[4] END AS code,
       TRY_CAST(c AS BIGINT) AS cases, TRY_CAST(d AS BIGINT) AS deaths
FROM t
WHERE n IN (5, 6) AND regexp_full_match(c, '[0-9]+') AND regexp_full_match(d, '[0-9]+')
  AND TRY_CAST(c AS BIGINT) IS NOT NULL AND TRY_CAST(d AS BIGINT) IS NOT NULL
"""

STATE_TOTALS_SQL = f"""
SELECT state, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
FROM ({COUNTY_ROWS_SQL}) GROUP BY state
"""

STATE_TOTALS_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY cases DESC, deaths DESC, state)::BIGINT AS rank,
       state, cases, deaths
FROM ({STATE_TOTALS_SQL})
"""

# One state per distinct case total; this library keeps the smallest name.
STATE_TOTALS_ONE_PER_CASES_SQL = f"""
SELECT row_number() OVER (ORDER BY cases DESC)::BIGINT AS rank, cases, state, deaths FROM (
  SELECT cases, min(state) AS state, arg_min(deaths, state) AS deaths
  FROM ({STATE_TOTALS_SQL}) GROUP BY cases)
"""

COUNTY_TOP1_SQL = f"""
SELECT state, county, cases, deaths, line_id FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY cases DESC, line_id) AS r
  FROM ({COUNTY_ROWS_SQL})) WHERE r = 1
"""

COUNTY_TOP3_SQL = f"""
SELECT state, r::INTEGER AS rank, county, cases FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY cases DESC, county) AS r
  FROM ({COUNTY_ROWS_SQL})) WHERE r <= 3
"""

COUNTY_SECONDARY_SORT_SQL = f"""
SELECT state, row_number() OVER (PARTITION BY state ORDER BY cases DESC, line_id)::BIGINT AS pos,
       county, cases, deaths, line_id
FROM ({COUNTY_ROWS_SQL})
"""

COUNTY_PARTITION_SQL = f"""
SELECT r.line_id, r.state,
       (CASE r.state WHEN 'Avenmoor' THEN 0 WHEN 'Brisca' THEN 1 WHEN 'Caldervale' THEN 2
        WHEN 'Dunmarch' THEN 3 WHEN 'Eskerra' THEN 4 ELSE 5 END)::INTEGER AS bucket, l.line
FROM ({COUNTY_ROWS_SQL}) r JOIN county_lines l USING (line_id)
"""

# The state dictionary of the routing job: state name -> output number.
# Every other state goes to output 5.
STATE_BUCKETS = {"Avenmoor": 0, "Brisca": 1, "Caldervale": 2, "Dunmarch": 3, "Eskerra": 4}
OTHER_BUCKET = 5


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "county_lines")


def county_rows(lines: DataFrame) -> DataFrame:
    """Valid typed county rows (line_id, date, county, state, code, cases, deaths)."""
    parsed = parse_county_lines(lines.select("line_id", "line"), keep=["line_id"])
    return parsed.filter("valid").drop("valid")


def county_delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the county lines, write valid rows and quarantine invalid ones.

    One pass writes every line partitioned by its ``valid`` flag: typed rows
    land in ``<work>/valid=true`` and rejected lines, with their line_id, in
    ``<work>/valid=false``.  The counts of both are printed as job counters.
    Returns the valid rows.
    """
    out = work_dir(spark, "county-scan")
    parsed = parse_county_lines(_lines(spark, data_dir).select("line_id", "line"), keep=["line_id", "line"])
    obs = Observation("county_scan")
    stored = parsed.observe(obs, F.count_if(F.col("valid")).alias("valid"),
                            F.count_if(~F.col("valid")).alias("invalid"))
    stored = stored.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    stored.write.mode("errorifexists").partitionBy("valid").parquet(out)
    counts = obs.get
    report_counters(spark, f"{out}-counters", "county_delimited_scan",
                    {"valid": counts["valid"], "invalid": counts["invalid"]})
    return (spark.read.parquet(out).filter(F.col("valid").cast("string") == F.lit("true"))
            .select("line_id", "date", "county", "state", "code", "cases", "deaths"))


def state_totals(rows: DataFrame) -> DataFrame:
    """Sum of cases and deaths per state.  With ANSI mode an overflow is an error."""
    return rows.groupBy("state").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))


def county_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """State totals written as ``state TAB cases TAB deaths`` lines."""
    out = work_dir(spark, "state-totals")
    totals = materialize(spark, state_totals(county_rows(_lines(spark, data_dir))), f"{out}/table")
    text_sink(totals, f"{out}/text", ["state", "cases", "deaths"])
    return totals


def state_totals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """State totals ranked by cases, deaths (both descending), then state; ties kept."""
    out = work_dir(spark, "state-totals-sorted")
    totals = state_totals(county_rows(_lines(spark, data_dir)))
    ranked = global_rank(spark, totals, [F.col("cases").desc(), F.col("deaths").desc(),
                                         F.col("state").asc()], "rank", f"{out}/ranked")
    ranked = ranked.select("rank", "state", "cases", "deaths")
    text_sink(ranked.orderBy("rank"), f"{out}/text")
    return ranked.orderBy("rank")


def state_totals_one_per_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state per distinct case total (the smallest name), ranked by cases descending."""
    out = work_dir(spark, "state-totals-one-per-cases")
    totals = state_totals(county_rows(_lines(spark, data_dir)))
    one = top_one_per_group(totals, ["cases"], F.col("state"), ["state", "deaths"], largest=False)
    ranked = global_rank(spark, one, [F.col("cases").desc()], "rank", f"{out}/ranked")
    ranked = ranked.select("rank", "cases", "state", "deaths")
    text_sink(ranked.orderBy("rank"), f"{out}/text")
    return ranked.orderBy("rank")


def county_top1_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state the row with the most cases; equal cases pick the smallest line_id."""
    rows = county_rows(_lines(spark, data_dir))
    key = F.struct(F.col("cases"), (-F.col("line_id")).alias("neg_line"))
    return top_one_per_group(rows, ["state"], key, ["county", "cases", "deaths", "line_id"])


def county_top_n_per_state(spark: SparkSession, folder: str, output: str, n: int = 3) -> DataFrame:
    """Read a folder of county text files and keep the ``n`` lines with most cases per state.

    Equal cases go by county.  The text output (``state TAB county TAB cases``)
    replaces that of earlier runs in ``output``, as its newest version.
    """
    lines = text_scan(spark, folder).select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line"))
    best = top_n_per_group(county_rows(lines), ["state"], [F.col("cases").desc(), F.col("county").asc()], n)
    best = materialize(spark, best.select("state", "rank", "county", "cases"), name="top-counties")
    replace_text(best, output, ["state", "county", "cases"])
    return best


def county_top3_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lines with most cases per state, from the per-day text files to a text output."""
    out = work_dir(spark, "top3")
    write_county_files(spark, data_dir, f"{out}/lines")
    return county_top_n_per_state(spark, f"{out}/lines", f"{out}/counties")


def county_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid rows by state, then cases descending, with the position in the state.

    A state holding a large share of the rows is ranked by many tasks (see
    :func:`position_in_group`).
    """
    rows = county_rows(_lines(spark, data_dir))
    order = [F.col("cases").desc(), F.col("line_id").asc()]
    placed = position_in_group(spark, rows, ["state"], order, "pos")
    return placed.select("state", "pos", "county", "cases", "deaths", "line_id").orderBy("state", "pos")


def route_by_dictionary(df: DataFrame, column: str, mapping: dict[str, int], default: int,
                        name: str = "bucket") -> DataFrame:
    """Add the output number of each row: ``mapping[column]``, else ``default``."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    lookup = F.try_element_at(F.create_map(*pairs), F.col(column))
    return df.withColumn(name, F.coalesce(lookup, F.lit(default)).cast("int"))


def county_partition_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid county lines to six outputs by state; write one folder per output."""
    out = work_dir(spark, "county-partition")
    lines = _lines(spark, data_dir)
    parsed = parse_county_lines(lines.select("line_id", "line"), keep=["line_id", "line"])
    valid = parsed.filter("valid").select("line_id", "state", "line")
    routed = route_by_dictionary(valid, "state", STATE_BUCKETS, OTHER_BUCKET)
    routed.select("line_id", "state", "bucket", "line").write.mode("errorifexists") \
        .partitionBy("bucket").parquet(out)
    return spark.read.parquet(out).select("line_id", "state", "bucket", "line")


STATE_DAILY_TOTALS_SQL = f"""
SELECT state, date, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
FROM ({COUNTY_ROWS_SQL}) GROUP BY state, date
"""


def state_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and deaths per state and report date over the valid county lines."""
    rows = county_rows(_lines(spark, data_dir))
    return rows.groupBy("state", "date").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))


COUNTY_DAILY_NEW_CASES_SQL = f"""
SELECT state, county, date, cases,
       lag(date) OVER w AS prev_date, cases - lag(cases) OVER w AS new_cases
FROM (SELECT state, county, date, arg_max(cases, line_id) AS cases FROM ({COUNTY_ROWS_SQL}) GROUP BY ALL)
WINDOW w AS (PARTITION BY state, county ORDER BY date)
"""


def daily_changes(rows: DataFrame) -> DataFrame:
    """Per county and date, the cumulative cases and their change since the county's last report.

    Of several rows for one date the one with the largest ``line_id`` counts;
    that is settled before the shuffle, so a county's window holds one row
    for each date.
    """
    days = rows.groupBy("state", "county", "date").agg(F.max_by("cases", "line_id").alias("cases"))
    by_date = Window.partitionBy("state", "county").orderBy("date")
    return days.select("state", "county", "date", "cases", F.lag("date").over(by_date).alias("prev_date"),
                       (F.col("cases") - F.lag("cases").over(by_date)).alias("new_cases"))


def county_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases of every county from each reported day to the next."""
    return daily_changes(county_rows(_lines(spark, data_dir)))
