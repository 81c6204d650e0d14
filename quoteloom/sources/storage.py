"""Partitioned Parquet storage for tick tables, grid features and metric grids.

Tick tables live under ``exchange=/symbol=/date=/hour=`` folders (UTC),
features under ``resample=/exchange=/symbol=/date=``. Partition values are
read back as text, as written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quoteloom import SERIES
from quoteloom.functions.measures import utc_date_text, utc_hour_text
from quoteloom.session import stage

TICK_PARTITIONS = ("exchange", "symbol", "date", "hour")
FEATURE_PARTITIONS = ("resample", "exchange", "symbol", "date")
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Upper bound on writer tasks (and files) per tick folder, so a busy series'
# hour is written by several tasks instead of one.
FILES_PER_FOLDER = 4


def file_by_own_time(df: DataFrame, time_col: str) -> DataFrame:
    """Set ``date`` and ``hour`` to the UTC date and hour of each row's own time."""
    return df.withColumns({"date": utc_date_text(time_col), "hour": utc_hour_text(time_col)})


def grouped_by_folder(df: DataFrame) -> DataFrame:
    """``df`` dealt so that each ``exchange/symbol/date/hour`` folder is written by few tasks."""
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_FOLDER))
    return df.repartition(*[F.col(c) for c in TICK_PARTITIONS], spread)


def write_ticks(df: DataFrame, path: str, time_col: str | None = None,
                mode: str = "append") -> None:
    """Append ticks as Parquet under ``exchange/symbol/date/hour`` folders.

    With ``time_col`` the partition is derived from each row's own time; the
    shuffle on the partition columns gives each folder few, large files.
    """
    if time_col:
        df = file_by_own_time(df, time_col)
    grouped_by_folder(df).write.mode(mode).partitionBy(*TICK_PARTITIONS).parquet(path)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    if not s.getFileSystem(conf).rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def refile_ticks(spark: SparkSession, store: str, time_col: str) -> str:
    """Re-file a tick store so each row sits under the UTC date and hour of its own time.

    The new store is written beside the old one and swapped in only after it
    is complete and holds the same number of rows; the old store is kept under
    the returned name.
    """
    old = scan_ticks(spark, store)
    tag = uuid.uuid4().hex[:12]
    fresh, kept = f"{store.rstrip('/')}.refiled-{tag}", f"{store.rstrip('/')}.replaced-{tag}"
    write_ticks(old, fresh, time_col, mode="errorifexists")
    if scan_ticks(spark, fresh).count() != old.count():
        raise RuntimeError(f"re-filed store {fresh} does not match {store}; left in place")
    _rename(spark, store, kept)
    _rename(spark, fresh, store)
    return kept


def with_text_partitions(schema: StructType, partitions: Sequence[str]) -> StructType:
    """``schema`` with the partition columns typed as strings (added when absent)."""
    fields = [f if f.name not in partitions else StructField(f.name, StringType(), True)
              for f in schema.fields]
    names = {f.name for f in fields}
    fields += [StructField(p, StringType(), True) for p in partitions if p not in names]
    return StructType(fields)


def scan_ticks(spark: SparkSession, root: str, columns: Sequence[str] | None = None,
               schema: StructType | None = None, glob: str = "*.parquet") -> DataFrame:
    """Every Parquet shard under ``root`` as one table, partition values kept as text.

    Files not matching ``glob`` (logs, markers) are ignored. With a schema,
    shards may carry extra or reordered columns.
    """
    reader = spark.read.option("basePath", root).option("pathGlobFilter", glob)
    reader = reader.option("recursiveFileLookup", "false")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    return df.select(*columns) if columns else df


def scan_with_drift(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every Parquet file under ``root`` read with one fixed schema.

    Shards written at different times may carry extra columns or another
    column order; the fixed schema selects its columns by name, so extra
    columns are dropped and order never matters.
    """
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(root).select(*schema.names))


def scan_first_available(spark: SparkSession, roots: Sequence[str],
                         schema: StructType | None = None) -> DataFrame:
    """Scan the first root holding at least one Parquet shard.

    Raises ``FileNotFoundError`` naming every root tried when none holds one.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for root in roots:
        path = jvm.org.apache.hadoop.fs.Path(root)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if name.endswith(".parquet") and not name.startswith((".", "_")):
                return scan_ticks(spark, root, schema=schema)
    raise FileNotFoundError("no Parquet shards under any of: " + ", ".join(roots))


def well_formed_dates(df: DataFrame) -> DataFrame:
    """Distinct well-formed ``date`` partition values per series with their rank in order."""
    from pyspark.sql import Window
    d = df.select(*SERIES, "date").filter(F.col("date").rlike(DATE_PATTERN)).distinct()
    w = Window.partitionBy(*SERIES).orderBy("date")
    return d.withColumn("rank", F.row_number().over(w).cast("int"))


def select_dates(df: DataFrame, date: str | None = None) -> DataFrame:
    """Keep each series' newest well-formed date (default), one named date, or all (``'*'``).

    Fails when nothing is selected, as the feature builders need input.
    """
    if date == "*":
        out = df
    elif date is not None:
        out = df.filter(F.col("date") == date)
    else:
        newest = (df.select(*SERIES, "date").filter(F.col("date").rlike(DATE_PATTERN))
                  .groupBy(*SERIES).agg(F.max("date").alias("date")))
        out = df.join(newest, [*SERIES, "date"], "left_semi").select(*df.columns)
    if out.limit(1).count() == 0:
        raise ValueError(f"no rows for date selection {date or 'newest'}")
    return out


def write_features(df: DataFrame, path: str, resample: str | None = None) -> None:
    """Store grid features by grid width, series and date, replacing only the dates written.

    Dynamic partition overwrite rewrites exactly the ``resample/exchange/
    symbol/date`` folders present in ``df`` and leaves every other untouched.
    """
    if resample is not None:
        df = df.withColumn("resample", F.lit(resample))
    if "date" not in df.columns:
        df = df.withColumn("date", utc_date_text(F.unix_millis("ts")))
    (df.repartition(*FEATURE_PARTITIONS)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*FEATURE_PARTITIONS).parquet(path))


def read_features(spark: SparkSession, path: str, schema: StructType,
                  resample: str | None = None) -> DataFrame:
    """Read stored features (all dates), optionally one grid width, partitions as text."""
    full = with_text_partitions(schema, FEATURE_PARTITIONS)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if resample is not None:
        df = df.filter(F.col("resample") == resample)
    return df


def save_metrics(df: DataFrame, folder: str, name: str, now: datetime | None = None) -> str:
    """Write a metrics grid as CSV with a header, stamped with the UTC run time, and
    overwrite the ``<name>_latest`` copy. Rows are sorted by the columns from left to
    right. Returns the stamped path.

    A stamped copy is never overwritten: a run in the same second as another
    takes the next free one.
    """
    now = now or datetime.now(timezone.utc)
    latest = f"{folder.rstrip('/')}/{name}_latest"
    # an exchange gathers the finished rows; without one, all that leads to them would run in a single task
    rows = df.repartition(1).sortWithinPartitions(*df.columns)
    while True:
        stamped = f"{folder.rstrip('/')}/{name}_{now.strftime('%Y%m%d_%H%M%S')}"
        try:
            rows.write.mode("errorifexists").option("header", True).csv(stamped)
            break
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            now += timedelta(seconds=1)
    copy = df.sparkSession.read.schema(df.schema).option("header", True).csv(stamped)
    copy.coalesce(1).write.mode("overwrite").option("header", True).csv(latest)
    return stamped


def read_metrics(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def _read_if_any(reader: DataFrameReader, pattern: str) -> DataFrame | None:
    """The Parquet files that ``pattern`` names, or None if there are none."""
    try:
        return reader.parquet(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_quote_layouts(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Quote shards stored hourly (``hour=HH/tob_*.parquet``) and flat (``tob.parquet``).

    Per series and date, hourly shards win when any exist; otherwise the flat
    file is read. Deciding per (series, date) means one series' hourly shards
    never hide another's flat file, and nothing is read twice. ``schema`` gives
    the data columns; ``exchange``, ``symbol``, ``date`` (and ``hour`` for
    hourly shards) come from the folders, as text.
    """
    root = root.rstrip("/")
    keys = ("exchange", "symbol", "date")
    folders = f"{root}/exchange=*/symbol=*/date=*"

    def reader(partitions: Sequence[str]) -> DataFrameReader:
        return spark.read.option("basePath", root).schema(with_text_partitions(schema, partitions))
    hourly = _read_if_any(reader((*keys, "hour")), f"{folders}/hour=*/tob_*.parquet")
    flat = _read_if_any(reader(keys), f"{folders}/tob.parquet")
    if hourly is None and flat is None:
        raise FileNotFoundError(f"no quote shards under {root}")
    if hourly is None or flat is None:
        return flat if hourly is None else hourly
    # folder names alone tell which dates have hourly shards, so no data column is read for them
    return hourly.unionByName(flat.join(hourly.select(*keys).distinct(), list(keys), "left_anti"))


def changed_partitions(new: DataFrame, old: DataFrame,
                       keys: Sequence[str] = (*SERIES, "date")) -> list[tuple]:
    """(series, date) partitions whose rows differ between two feature tables.

    Both sides are compared as multisets of whole rows; only the list of
    changed partitions (one entry per series and date) reaches the driver.
    """
    cols = list(new.columns)
    diff = new.exceptAll(old.select(*cols)).unionByName(old.select(*cols).exceptAll(new))
    return [tuple(r) for r in diff.select(*keys).distinct().collect()]


def rewrite_changed(spark: SparkSession, features: DataFrame, dates: DataFrame, store: str,
                    resample: str) -> list[tuple]:
    """Of the (series, date) partitions in ``dates``, rewrite those whose stored rows differ from ``features``.

    All other partitions keep their files. Returns the rewritten partitions.
    """
    keys = [*SERIES, "date"]
    schema = StructType([features.schema[c] for c in features.columns])
    old = read_features(spark, store, schema, resample).select(*features.columns)
    new = stage(features.join(dates, keys, "left_semi").select(*features.columns), "rebuilt_features", cache=False)
    changed = changed_partitions(new, old.join(dates, keys, "left_semi"))
    if changed:
        rewritten = spark.createDataFrame(changed, "exchange string, symbol string, date string")
        write_features(new.join(rewritten, keys, "left_semi"), store, resample)
    return changed


def merge_features(df: DataFrame, path: str, resample: str) -> None:
    """Store grid features, keeping stored rows of the same partitions that ``df`` does not replace.

    A run over one storage date can also give a few rows of the UTC date before,
    whose other rows must stay.
    """
    spark, keys = df.sparkSession, [*SERIES, "date"]
    df = stage(df, "new_features", cache=False)
    path_object = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if path_object.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path_object):
        stored = read_features(spark, path, df.schema, resample).select(*df.columns)
        kept = (stored.join(df.select(*keys).distinct(), keys, "left_semi")
                .join(df.select(*SERIES, "ts"), [*SERIES, "ts"], "left_anti").select(*df.columns))
        df = stage(df.unionByName(kept), "merged_features", cache=False)  # read before its folders are replaced
    write_features(df, path, resample)
