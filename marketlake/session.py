"""Table access and the shared work folder of a session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table stored as Parquet under ``root``.

    Landed timestamps are UTC instants written without a zone, which Spark
    reads as TIMESTAMP_NTZ; they are turned into TIMESTAMP values for the
    same instants whatever the session time zone.
    """
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    zone = spark.conf.get("spark.sql.session.timeZone")
    return df.withColumns({c: F.from_utc_timestamp(F.col(c).cast("timestamp"), zone) for c in ntz})


def read_stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = 1000) -> DataFrame:
    """One landed table under ``root`` read as a stream (new files are picked up as they land).

    A micro-batch takes at most ``files_per_batch`` files, so that a backlog is
    worked off in several batches; None takes the whole backlog at once.

    The table is a folder of Parquet files, or a single file; a single file
    is streamed from its folder with a file-name filter.
    """
    path = os.path.join(root, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    local = path.removeprefix("file:")
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "://" not in local and os.path.isfile(local):
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    else:
        df = reader.parquet(path)
    ntz = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    return df.withColumns({c: F.from_utc_timestamp(F.col(c).cast("timestamp"), zone) for c in ntz}) if ntz else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows round-robin over the cluster's cores before CPU-heavy Python work.

    Only when the input arrives in fewer partitions than there are cores (a
    few large files, or one Parquet row group): a table already read in many
    splits is left as it is, so no shuffle is added at scale. Streams are
    left as they are.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the context (Spark Connect) keep the input layout.
        return df
    return df.repartition(cores) if parts < cores else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. When the session has none and runs in
    local mode, a folder is created for it; a cluster must name one.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions expose no context; only the setting can name the folder.
        sc = None
    d = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.removeprefix("file:")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "marketlake", f"{name}-{uuid.uuid4().hex[:12]}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any storage that Spark can read."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(at)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """The paths of the data files and folders in ``folder``, in any storage that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatus(path)
    paths = [os.path.join(folder, f.getPath().getName()) for f in found]
    return [p for p in paths if not os.path.basename(p).startswith(("_", "."))]


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Give a file its target path, in the place of a file that is there."""
    fs, conf = spark._jvm.org.apache.hadoop.fs, spark._jsparkSession.sessionState().newHadoopConf()
    rename = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    to = fs.Path(target)
    to.getFileSystem(conf).mkdirs(to.getParent())
    storage = fs.FileContext.getFileContext(to.getFileSystem(conf).getUri(), conf)
    storage.rename(fs.Path(source), to, options)
