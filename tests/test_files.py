"""File formats: text folders, listings, archives, compression, ORC, SequenceFile, MapFile."""

import os
import tempfile

import pyspark.sql.functions as F

from tessera.plans import files
from tessera.session import table
from tessera.sources import compressed as cz
from tessera.sources.files import file_listing
from tessera.sources.hadoop import read_sequence, write_map_files, write_sequence_pairs
from tessera.sources.text import tagged_scan
from tests.conftest import as_set, plan_text
from tests.schemas import COUNTY, GOODS, PAYMENTS, STUDENTS


def local(path: str) -> str:
    return path.replace("file://", "").replace("file:", "")


def test_text_files_round_trip_with_blank_lines(spark, tables):
    # Made-up lines with Unicode, an empty line and two files.
    rows = [(1, "a.csv", "x,ü"), (2, "b.csv", ""), (3, "a.csv", "y"), (4, "b.csv", "中")]
    f = tables({"county_lines": (rows, COUNTY)})
    assert as_set(files.text_lines_scan(spark, f)) == sorted([("a.csv", "x,ü"), ("a.csv", "y"),
                                                           ("b.csv", ""), ("b.csv", "中")])


def test_listing_includes_empty_files(spark):
    root = tempfile.mkdtemp(prefix="listing-")
    os.makedirs(f"{root}/sub")
    for name, text in [("a.txt", "abc\n"), ("empty.txt", ""), ("sub/b.txt", "ü\n")]:
        with open(f"{root}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    got = as_set(file_listing(spark, root).select("file_name", "size"))
    assert got == [("a.txt", 4), ("b.txt", 3), ("empty.txt", 0)]


def test_pack_and_unpack(spark):
    root = tempfile.mkdtemp(prefix="pack-")
    os.makedirs(f"{root}/in")
    for name, text in [("a.txt", "abc\n"), ("e.txt", ""), ("z.txt", "straße\n")]:
        with open(f"{root}/in/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    packed = as_set(files.pack_files(spark, f"{root}/in", f"{root}/archive"))
    import hashlib
    assert packed == [("a.txt", hashlib.md5(b"abc\n").hexdigest(), 4),
                      ("e.txt", hashlib.md5(b"").hexdigest(), 0),
                      ("z.txt", hashlib.md5("straße\n".encode()).hexdigest(), 8)]
    unpacked = as_set(files.unpack_files(spark, f"{root}/archive"))
    assert [(n, c) for n, _, c in unpacked] == [("a.txt", "abc\n"), ("e.txt", ""), ("z.txt", "straße\n")]
    with open(f"{root}/archive/part-r-00000", "rb") as fh:
        assert fh.read(3) == b"SEQ"


def test_compressed_text_formats(spark, data_root):
    lines = files.search_lines(spark, f"{data_root}/sf0.001")
    want = as_set(lines)
    for codec in (cz.GZIP, cz.SNAPPY, cz.LZOP):
        out = tempfile.mkdtemp(prefix="cz-") + "/out"
        cz.write_compressed_text(lines, "value", out, codec)
        assert cz.check_format(spark, out, codec) == 0
        assert as_set(cz.read_compressed_text(spark, out, codec)) == want
    # Without the codec an lzop file would come back as compressed bytes, not lines.
    assert as_set(spark.read.text(out)) != want


def test_conversion_plans_do_not_shuffle(spark, data_root):
    assert "Exchange" not in plan_text(files.search_lines(spark, f"{data_root}/sf0.001"))


def test_payments_orc_round_trip(spark, tables):
    # Made-up payment lines: a remark with commas, a cut line and an empty card type.
    rows = [(1, "1,alipay,7,1234****9,,2026-03-01 00:00:01,2026-03-01 00:00:02,a, b,，c"),
            (2, "2,wechat,8"), (3, "3,card,9,1****2,DEBIT,t1,t2,")]
    f = tables({"payment_lines": (rows, PAYMENTS)})
    orc = as_set(files.payments_to_orc(spark, f))
    assert orc == [("1", "alipay", "7", "1234****9", "", "2026-03-01 00:00:01", "2026-03-01 00:00:02",
                    "a, b,，c"), ("3", "card", "9", "1****2", "DEBIT", "t1", "t2", "")]
    assert as_set(files.payments_orc_to_text(spark, f)) == sorted([(rows[0][1],), (rows[2][1],)])


def test_sequence_pairs_keep_large_keys(spark, tables):
    rows = [(1, "a b", 0, 1, 2, 3, 1.5), (2**40, None, 1, 1, 1, 1, None)]
    f = tables({"students": (rows, STUDENTS)})
    out = tempfile.mkdtemp(prefix="seq-") + "/pairs"
    write_sequence_pairs(table(spark, f, "students"), "sid", "sname", out)
    assert as_set(read_sequence(spark, f"{out}/*", "bigint", "string")) == [(1, "a b"), (2**40, "")]
    with open(f"{local(out)}/int/part-r-00000", "rb") as fh:
        head = fh.read(200)
    assert b"GzipCodec" in head and head[:3] == b"SEQ"


def test_map_files_sorted_with_index(spark, tables):
    goods = [("b", "1", "x", None), ("a", "2", None, None), ("a", "3", "y", None), ("ä", "4", "z", None)]
    f = tables({"goods": (goods, GOODS)})
    df = files.mapfile_roundtrip(spark, f)
    assert as_set(df) == [("a", "a|2|"), ("a", "a|3|y"), ("b", "b|1|x"), ("ä", "ä|4|z")]
    out = tempfile.mkdtemp(prefix="mf-") + "/m"
    write_map_files(table(spark, f, "goods").select("goods_id", F.lit("v").alias("v")), "goods_id", "v", out, 2)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert parts and all(sorted(os.listdir(f"{out}/{p}")) == [".data.crc", ".index.crc", "data", "index"]
                         for p in parts)
    for p in parts:
        keys = [k for k, _ in read_sequence(spark, f"{out}/{p}/data").collect()]
        assert keys == sorted(keys)


def test_tagged_scan(spark):
    root = tempfile.mkdtemp(prefix="tagged-")
    with open(f"{root}/goods.txt", "w") as fh:
        fh.write("g1|SKU|name\n")
    with open(f"{root}/orders-1.txt", "w") as fh:
        fh.write("o1|g1|1.50\no2||\n")
    got = as_set(tagged_scan(spark, root, [("goods", "goods")], "order"))
    assert got == [("goods", "g1", "SKU", "name"), ("order", "o1", "g1", "1.50"), ("order", "o2", "", "")]


def test_text_sink_modes(spark):
    import datetime as dt

    import pytest

    from tessera.sources.text import read_delimited, text_sink, timestamped_path
    root = tempfile.mkdtemp(prefix="sink-")
    when = dt.datetime(2026, 3, 1, 12, 0, 0, 5, tzinfo=dt.timezone.utc)
    out = timestamped_path(root, when)
    assert out.endswith("/20260301-120000-000005")
    df = spark.createDataFrame([("a", None), (None, 2)], "w string, n bigint")
    text_sink(df, out)
    assert as_set(read_delimited(spark, out, ["w", "n"], ["string", "bigint"])) == [("", 2), ("a", None)]
    with pytest.raises(Exception):
        text_sink(df, out)
