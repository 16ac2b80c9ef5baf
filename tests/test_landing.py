"""Landed report files built by the tests: ZIP edge cases, CSV layouts, report loaders, archives."""

from __future__ import annotations

import datetime as dt
import glob
import io
import os
import tempfile
import zipfile

import pytest

from marketlake.plans import archive
from marketlake.sources.common import write_partitioned
from marketlake.sources.landing import csv_lines, csv_records, first_entry

LANDED = dt.datetime(2024, 1, 2, 9, 0)


def make_zip(entries) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def landed_root(spark, files) -> str:
    """A fresh landing folder holding landed_files.parquet with the given (path, report, content, landed_at)."""
    root = tempfile.mkdtemp(prefix="landing-")
    rows = [(p, r, ts or LANDED, len(c), bytearray(c)) for p, r, c, ts in files]
    df = spark.createDataFrame(rows, "path string, report string, landed_at timestamp, length bigint, content binary")
    df.coalesce(1).write.parquet(os.path.join(root, "landed_files.parquet"))
    return root


BHAV_HEADER = "TradDt,BizDt,Sgmt,Src,FinInstrmTp,TckrSymb,SctySrs,OpnPric,HghPric,LwPric,ClsPric,LastPric,PrvsClsgPric,TtlTradgVol,TtlTrfVal,TtlNbOfTxsExctd\n"


def bhav(day: str, rows) -> bytes:
    lines = [f"{day},{day},CM,NSE,STK,{s},{ser},1,1,1,{c},{c},{p},10,100.5,3\n" for s, ser, c, p in rows]
    return (BHAV_HEADER + "".join(lines)).encode()


def name_for(day: str) -> str:
    return f"landing/cm/BhavCopy_NSE_CM_0_0_0_{day.replace('-', '')}_F_0000.csv.zip"


def test_first_entry_cases():
    assert first_entry(make_zip([]))["problem"] == "empty"
    assert first_entry(make_zip([("reports/", b"")]))["problem"] == "directories"
    two = first_entry(make_zip([("reports/", b""), ("a.csv", b"x,y\n1,2\n"), ("readme.txt", b"hi")]))
    assert (two["entry_name"], two["payload"], two["problem"]) == ("a.csv", b"x,y\n1,2\n", None)
    whole = make_zip([("a.csv", b"x" * 100)])
    assert first_entry(whole[: len(whole) // 2])["problem"] == "unreadable"
    assert first_entry(b"not a zip")["problem"] == "unreadable"
    assert first_entry(make_zip([("a.csv", b"x" * 100)]), limit=100)["problem"] is None
    assert first_entry(make_zip([("a.csv", b"x" * 101)]), limit=100)["problem"] == "oversize"


def test_csv_records_layouts():
    # A byte-order mark, a padded and repeated header name, quoted commas and newlines,
    # short and long rows and a blank line.
    text = '\ufeffA, B ,A\n1,"x,y",3\n\n4\n5,"multi\nline",6,7\n'.encode()
    rows = list(csv_records(text))
    assert rows[0][0] == [" B ", "A"]
    assert [r for _, r in rows] == [["x,y", "3"], [None, None], ["multi\nline", "6"]]

def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    rows = spark.range(200_000).repartition(8).selectExpr("if(id < 1000, 'small', 'large') as day", "uuid() as text")
    spark.conf.set(setting, "1m")
    try:
        write_partitioned(rows, str(tmp_path / "t"), ["day"])
    finally:
        spark.conf.set(setting, before)
    assert len(glob.glob(str(tmp_path / "t/day=large/*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


def test_manifest_marks_landed_files(spark):
    files = [
        ("landing/fo/fo_secban_02012024.csv", "fo_ban", b"t\n", None),
        ("fo_secban_03012024.csv", "fo_ban", b"t\n", None),
    ]
    root = landed_root(spark, files)
    rows = {
        (r.report, r.file_date): (r.file_name, r.landed)
        for r in archive.report_manifest(spark, root, "2024-01-02", "2024-01-03").collect()
    }
    assert len(rows) == 14
    assert rows[("fo_ban", dt.date(2024, 1, 2))] == ("fo_secban_02012024.csv", True)
    assert rows[("fo_ban", dt.date(2024, 1, 3))] == ("fo_secban_03012024.csv", False)
    assert rows[("oi_limits", dt.date(2024, 1, 2))] == ("oi_cli_limit_02-JAN-2024.lst", False)
    assert rows[("fii_stats", dt.date(2024, 1, 3))] == ("fii_stats_03-Jan-2024.xls", False)
    with pytest.raises(ValueError):
        archive.report_manifest(spark, root, "2024-01-02", "2024-01-03", reports=["nothing"])


def test_one_pass_gives_lines_and_outcomes(spark):
    good = make_zip([("b.csv", bhav("2024-01-02", [("AAA", "EQ", 1, 1), ("BBB", "EQ", 1, 1)]))])
    contents = {"good.zip": good, "header.zip": make_zip([("b.csv", b"TradDt,TckrSymb\n")]), "none.zip": make_zip([]), "torn.zip": good[:40]}
    files = spark.createDataFrame(
        [(path, dt.datetime(2024, 5, 1), bytearray(data)) for path, data in contents.items()],
        "path string, landed_at timestamp, content binary",
    )
    found = {(r.path, r.line_no, r.problem) for r in csv_lines(files, outcomes=True).collect()}
    assert found == {
        ("good.zip", 1, None), ("good.zip", 2, None), ("header.zip", None, None), ("none.zip", None, "empty"),
        ("torn.zip", None, "unreadable"),
    }
