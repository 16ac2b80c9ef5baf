"""Raw files in the landing area: ZIP extraction, CSV records and file-name dates.

A ZIP cannot be split, so each archive is opened by one task: a vectorized
Arrow UDF reads the central directory with the standard library and returns
the first file's bytes. CSV payloads are parsed per file by Python's ``csv``
module (quoted commas and newlines are legal) inside ``mapInPandas``, emitting
one row per data line in bounded batches; everything after that - typing,
cleaning, ranking - is native Spark.
"""

from __future__ import annotations

import csv
import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from marketlake.operators.filters import as_list
from marketlake.session import read_table, spread

# Largest payload that the raw and unzipped report tables accept, compressed or not: 50 MiB.
MAX_PAYLOAD_BYTES = 52428800

# Rows per batch emitted by the CSV reader.
CSV_BATCH_ROWS = 8192

ENTRY_TYPE = T.StructType(
    [
        T.StructField("entry_name", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("entry_size", T.LongType()),
        T.StructField("problem", T.StringType()),
    ]
)


def first_entry(data: bytes | None, limit: int | None = MAX_PAYLOAD_BYTES) -> dict:
    """The first non-directory entry of a ZIP archive, in central-directory order.

    ``problem`` is None on success, else 'unreadable', 'empty', 'directories'
    or 'oversize' (uncompressed size over ``limit``, if there is one); later
    entries are ignored.
    """
    out = {"entry_name": None, "payload": None, "entry_size": None, "problem": None}
    if data is None:
        out["problem"] = "unreadable"
        return out
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            infos = z.infolist()
            if not infos:
                out["problem"] = "empty"
                return out
            entry = next((i for i in infos if not i.filename.endswith("/")), None)
            if entry is None:
                out["problem"] = "directories"
                return out
            out["entry_name"] = entry.filename
            out["entry_size"] = entry.file_size
            if limit is not None and entry.file_size > limit:
                out["problem"] = "oversize"
                return out
            with z.open(entry) as f:
                payload = f.read(-1 if limit is None else limit + 1)
            if limit is not None and len(payload) > limit:
                out["problem"] = "oversize"
                return out
            out["payload"] = payload
            out["entry_size"] = len(payload)
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, ValueError, NotImplementedError, RuntimeError):
        out = {"entry_name": None, "payload": None, "entry_size": None, "problem": "unreadable"}
    return out


def first_zip_entry(content: Column | str, limit: int | None = MAX_PAYLOAD_BYTES) -> Column:
    """Struct (entry_name, payload, entry_size, problem) of a ZIP archive column; see ``first_entry``."""

    @pandas_udf(ENTRY_TYPE)
    def entries(contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([first_entry(None if c is None else bytes(c), limit) for c in contents])

    # Marked nondeterministic so the optimizer never copies the call into a pushed-down
    # filter: each archive is opened once.
    return entries.asNondeterministic()(F.col(content) if isinstance(content, str) else content)


def landed_files(spark: SparkSession, root: str, reports=None) -> DataFrame:
    """Landed files, optionally of some reports only (the filter reaches the Parquet scan)."""
    df = read_table(spark, root, "landed_files")
    rs = as_list(reports)
    return df if rs is None else df.filter(F.col("report").isin(rs))


# File-name patterns of the daily reports, used to tell which report a landed file carries.
REPORT_NAME_PATTERNS = (
    ("equity_bhavcopy", r"^BhavCopy_NSE_CM_0_0_0_\d{8}_F_0000\.csv\.zip$"),
    ("fo_ban", r"^fo_secban_\d{8}\.csv$"),
    ("participant_volume", r"^fao_participant_vol_\d{8}\.csv$"),
    ("oi_limits", r"^oi_cli_limit_\d{2}-[A-Za-z]{3}-\d{4}\.lst$"),
    ("span_margins", r"^nsccl\.\d{8}\.i1\.zip$"),
    ("fii_stats", r"^fii_stats_\d{2}-[A-Za-z]{3}-\d{4}\.xls$"),
    ("slb_bhavcopy", r"^SLBM_BC_\d{8}\.DAT$"),
)


def scan_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The landed-files table read straight from a landing folder (all sub-folders).

    Gives (path, report, landed_at, length, content) like the landed_files
    table: the report is told from the file name (null for other files) and
    landed_at is the file's modification time. Spark lists and reads the
    files in parallel; filters on report or path run before any content is used.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    name = file_name("path")
    report = F.lit(None).cast("string")
    for r, pattern in reversed(REPORT_NAME_PATTERNS):
        report = F.when(name.rlike(pattern), F.lit(r)).otherwise(report)
    return raw.select(
        "path",
        report.alias("report"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length").cast("bigint").alias("length"),
        "content",
    )


def file_name(path: Column | str = "path") -> Column:
    """The last component of a path."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"([^/]*)$", 1)


def name_date(path: Column | str, pattern: str, fmt: str) -> Column:
    """A date embedded in the file name: ``pattern`` has one capture group read with ``fmt``."""
    return F.try_to_date(F.nullif(F.regexp_extract(file_name(path), pattern, 1), F.lit("")), fmt)


def zip_report_extract(files: DataFrame) -> DataFrame:
    """One row per archive (path ending in .zip, any case): its first file, or error_class 'zip'."""
    zips = spread(files.filter(F.lower("path").endswith(".zip"))).withColumn("_e", first_zip_entry("content"))
    ok = F.col("_e.problem").isNull()
    return zips.select(
        "path",
        F.when(ok, F.col("_e.entry_name")).alias("entry_name"),
        F.when(ok, F.col("_e.payload")).alias("payload"),
        F.when(~ok, F.lit("zip")).alias("error_class"),
    )


def unzipped(files: DataFrame, limit: int | None = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Landed files with ``payload`` (the first ZIP entry for .zip paths, else the content),
    ``problem`` ('unreadable', 'empty', 'directories', 'oversize' or null) and ``entry_name``.
    Entries of more than ``limit`` bytes are oversize; None accepts any size."""
    is_zip = F.lower("path").endswith(".zip")
    opened = spread(files).withColumn("_e", first_zip_entry(F.when(is_zip, F.col("content")), limit))
    return opened.select(
        *files.columns,
        F.when(is_zip, F.col("_e.entry_name")).alias("entry_name"),
        F.when(is_zip, F.col("_e.payload")).otherwise(F.col("content")).alias("payload"),
        F.when(is_zip, F.col("_e.problem")).alias("problem"),
    )


def raw_report_scan(files: DataFrame) -> DataFrame:
    """Every landed file's payload (ZIPs unzipped); error_class 'zip' or 'size' blanks it."""
    u = unzipped(files)
    error = (
        F.when(F.col("length") > MAX_PAYLOAD_BYTES, "size")
        .when(F.col("problem") == "oversize", "size")
        .when(F.col("problem").isNotNull(), "zip")
        .when(F.length("payload") > MAX_PAYLOAD_BYTES, "size")
    )
    return u.withColumn("error_class", error).select(
        "path",
        "report",
        "landed_at",
        F.when(F.col("error_class").isNull(), F.col("payload")).alias("payload"),
        F.when(F.col("error_class").isNull(), F.length("payload").cast("bigint")).alias("payload_length"),
        "error_class",
    )


CSV_LINE_TYPE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)


def csv_records(data: bytes, skip_lines: int = 0):
    """(header, rows) of a CSV payload: the header is the first record after
    ``skip_lines`` records, without a leading byte-order mark; names are kept
    as written. Each row is aligned to the header: short rows are padded with
    None, extra fields dropped, empty fields None. A name repeated in the
    header keeps its last column. Blank lines are skipped."""
    text = data.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    # A field may be as long as its file, for instance after a stray opening quote.
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    reader = csv.reader(io.StringIO(text, newline=""))
    header = None
    skipped = 0
    for rec in reader:
        if skipped < skip_lines:
            skipped += 1
            continue
        if not rec:
            continue
        if header is None:
            last = {name: i for i, name in enumerate(rec)}
            keep = sorted(last.values())
            header = [rec[i] for i in keep]
            continue
        yield header, [(rec[i] if i < len(rec) and rec[i] != "" else None) for i in keep]


def csv_lines(files: DataFrame, skip_lines: int = 0, outcomes: bool = False) -> DataFrame:
    """One row per data line of each file (path, landed_at, line_no, header, fields).

    The text is the file's ``payload`` column when it has one; otherwise its
    ``content``, where a path ending in .zip (any case) is opened here and its
    first file read, so an archive crosses into Python once and its text never
    travels back; archives without a usable first file yield no lines (see
    ``zip_problems``). ``line_no`` counts data lines from 1 per file. Files are
    parsed one at a time and rows leave in batches, so a large file never sits
    in memory twice.

    With ``outcomes``, a file without data lines has one row without a line
    number, whose ``problem`` column says what keeps the archive from yielding a
    first file (null if nothing does), so that one pass gives lines and rejects.
    """
    has_payload = "payload" in files.columns
    src = files.select(
        "path",
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        F.col("payload" if has_payload else "content").alias("data"),
    ).filter(F.col("data").isNotNull())
    src = spread(src)
    schema = T.StructType(CSV_LINE_TYPE.fields + [T.StructField("problem", T.StringType())] * outcomes)

    def parse(batches):
        cols = {name: [] for name in schema.fieldNames()}

        def add(*values):
            for column, value in zip(cols.values(), values):
                column.append(value)

        def flush():
            frame = pd.DataFrame(cols)
            for v in cols.values():
                v.clear()
            return frame

        for batch in batches:
            for path, landed_at, data in zip(batch["path"], batch["landed_at"], batch["data"]):
                data, problem = bytes(data), None
                if not has_payload and path.lower().endswith(".zip"):
                    entry = first_entry(data, limit=None)
                    data, problem = entry["payload"], entry["problem"]
                n = 0
                for n, (header, row) in enumerate(csv_records(data or b"", skip_lines), start=1):
                    add(path, landed_at, n, header, row, None)
                    if len(cols["path"]) >= CSV_BATCH_ROWS:
                        yield flush()
                if outcomes and n == 0:
                    add(path, landed_at, None, None, None, problem)
        if cols["path"]:
            yield flush()

    return src.mapInPandas(parse, schema)


@pandas_udf(T.StringType())
def _zip_problem_udf(contents: pd.Series) -> pd.Series:
    return pd.Series([first_entry(None if c is None else bytes(c), limit=None)["problem"] for c in contents], dtype=object)


def zip_problem(content: Column | str) -> Column:
    """What keeps an archive from yielding a first file, or null; the extracted bytes are not returned."""
    return _zip_problem_udf.asNondeterministic()(content)


def zip_problems(files: DataFrame) -> DataFrame:
    """Archives (paths ending in .zip, any case) with what keeps them from yielding a first file:
    (path, problem) for the bad ones only."""
    zips = spread(files.filter(F.lower("path").endswith(".zip")).select("path", "content"))
    checked = zips.withColumn("problem", zip_problem("content"))
    return checked.filter(F.col("problem").isNotNull()).select("path", "problem")


def field_map(header: Column | str = "header", fields: Column | str = "fields", normalize: bool = False) -> Column:
    """Map of header name to field text; ``normalize`` trims and lower-cases names."""
    h = F.col(header) if isinstance(header, str) else header
    if normalize:
        h = F.transform(h, lambda x: F.lower(F.trim(x)))
        # Names that collide after normalizing keep their last column.
        h = F.transform(h, lambda x, i: F.when(F.array_position(F.slice(h, i + 2, F.size(h)), x) > 0, F.lit(None)).otherwise(x))
        fields_col = F.col(fields) if isinstance(fields, str) else fields
        zipped = F.filter(F.arrays_zip(h.alias("k"), fields_col.alias("v")), lambda s: s["k"].isNotNull())
        return F.map_from_entries(zipped)
    f = F.col(fields) if isinstance(fields, str) else fields
    return F.map_from_arrays(h, f)


def csv_report_scan(files: DataFrame, skip_lines: int = 0) -> DataFrame:
    """Long header-keyed table: one row per data line and header name, value text as written."""
    lines = csv_lines(files, skip_lines)
    return lines.select(
        "path",
        "line_no",
        F.explode(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("value"))).alias("c"),
    ).select("path", "line_no", "c.column_name", "c.value")
