"""Reading stores and daily tables.

A reading store is append-only: rows are never rewritten.  It is read as a
set of base tables (an exported snapshot, read-only to this library) plus an
append folder this library owns.  Each append goes into its own
``batch=<name>`` sub-folder and is written with ``overwrite`` on that
sub-folder only, so retrying a batch replaces its own rows instead of adding
them twice.

Beside the batches, ``_marks`` keeps one tiny row per batch with the
largest id it holds, so the next id never needs a scan of the whole store.

Streams leave many small batches.  A merge copies them into a few large files
under ``_merged`` and then writes one new manifest, which names these files and
the batches they replace.  Readers go by the newest manifest: until it is there
they see the batches, from then on the merged files.  Files of replaced batches
stay where they are for readers that have already begun; no reader opens them
anew.

Daily tables are replaced as a whole on every refresh.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaflow.schemas import Feed

BATCH_COLUMN = "batch"
_EMPTY_BATCH = "_created"
_BASE_MARK = "_base"
_MARKS = "_marks"
_MERGED, _MANIFESTS = "_merged", "_manifests"
FILE_BYTES = 128 << 20  # about the size of merged files
_MARK_SCHEMA = T.StructType([T.StructField("max_id", T.LongType())])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` projected to ``schema``'s columns, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _fs_path(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path itself, as Spark resolves them."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a directory (a table written as part files)."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


@dataclass(frozen=True)
class Manifest:
    """Merged folders with their bytes, and the batch folders whose rows they hold."""

    folders: dict[str, int] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    version: int = 0


@dataclass
class ReadingStore:
    """An append-only reading table: base snapshots plus an owned append folder."""

    feed: Feed
    appends: str | None = None
    base: list[str] = field(default_factory=list)
    fmt: str = "parquet"

    @property
    def schema(self) -> T.StructType:
        return self.feed.store_schema

    def ensure(self, spark: SparkSession) -> None:
        """Creates the append folder empty and typed if it is absent; never touches rows.

        Creating it also records the base tables' largest id once.
        """
        if self.appends is None or _exists(spark, self.appends):
            return
        empty = spark.createDataFrame([], self.schema)
        empty.write.mode("ignore").format(self.fmt).save(f"{self.appends}/{BATCH_COLUMN}={_EMPTY_BATCH}")
        base_ids = [spark.read.schema(self.schema).format(self.fmt).load(p).select("id") for p in self.base]
        top = None
        for ids in base_ids:
            m = ids.agg(F.max("id")).first()[0]
            top = m if top is None or (m is not None and m > top) else top
        self._write_mark(spark, _BASE_MARK, top)

    def _mark_path(self, batch: str) -> str:
        return f"{self.appends}/{_MARKS}/{BATCH_COLUMN}={batch}"

    def _write_mark(self, spark: SparkSession, batch: str, max_id: int | None) -> None:
        mark = spark.createDataFrame([(max_id,)], _MARK_SCHEMA).coalesce(1)
        mark.write.mode("overwrite").parquet(self._mark_path(batch))

    def last_id(self, spark: SparkSession, exclude_batch: str | None = None) -> int:
        """The largest stored id (0 for an empty store), from the per-batch marks.

        Falls back to scanning the ids when the store has no marks (a store
        that was not created by :meth:`ensure`).
        """
        marks = f"{self.appends}/{_MARKS}" if self.appends is not None else None
        if marks is None or not _exists(spark, marks):
            top = self.read(spark, exclude_batch).agg(F.max("id")).first()[0]
            return int(top) if top is not None else 0
        with_batch = T.StructType(_MARK_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
        rows = spark.read.schema(with_batch).parquet(marks)
        if exclude_batch is not None:
            rows = rows.where(F.col(BATCH_COLUMN) != F.lit(exclude_batch))
        top = rows.agg(F.max("max_id")).first()[0]
        return int(top) if top is not None else 0

    def read(self, spark: SparkSession, exclude_batch: str | None = None) -> DataFrame:
        """All stored rows, typed, without the batch column.

        ``exclude_batch`` leaves out one batch's own rows, which a retried
        batch needs so that it does not see its earlier partial write.
        """
        parts = [conform(spark.read.schema(self.schema).format(self.fmt).load(p), self.schema) for p in self.base]
        if self.appends is not None and _exists(spark, self.appends):
            appended = self._with_batch(spark)
            if exclude_batch is not None:
                appended = appended.where(F.col(BATCH_COLUMN) != F.lit(exclude_batch))
            parts.append(conform(appended, self.schema))
        if not parts:
            return spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def manifest(self, spark: SparkSession) -> Manifest:
        """The newest manifest; an empty one for a store that was never merged."""
        fs, pattern = _fs_path(spark, f"{self.appends}/{_MANIFESTS}/*.json")
        found = sorted(status.getPath().toString() for status in fs.globStatus(pattern) or [])
        if not found:
            return Manifest()
        stream = fs.open(_fs_path(spark, found[-1])[1])
        try:
            return Manifest(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def open_batches(self, spark: SparkSession, manifest: Manifest) -> list[str]:
        """Folders of completely written batches that ``manifest`` doesn't replace."""
        fs, pattern = _fs_path(spark, f"{self.appends}/{BATCH_COLUMN}=*/_SUCCESS")
        complete = [status.getPath().getParent().getName() for status in fs.globStatus(pattern) or []]
        return sorted(set(complete) - set(manifest.batches))

    def _load(self, spark: SparkSession, folders: list[str], batches: list[str]) -> DataFrame:
        """Rows of merged folders and of batch folders, with their batch."""
        with_batch = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
        reader = spark.read.schema(with_batch).format(self.fmt)
        rows = reader.load([f"{self.appends}/{_MERGED}/{f}" for f in folders]) if folders else spark.createDataFrame([], with_batch)
        if batches:
            appended = reader.option("basePath", self.appends).load([f"{self.appends}/{b}" for b in batches])
            rows = rows.unionByName(appended) if folders else appended
        return rows

    def _with_batch(self, spark: SparkSession) -> DataFrame:
        manifest = self.manifest(spark)
        return self._load(spark, list(manifest.folders), self.open_batches(spark, manifest))

    def prepare_merge(self, spark: SparkSession, file_bytes: int = FILE_BYTES) -> Manifest | None:
        """Copies the open batches into few files and returns the manifest that would switch to them.

        Readers don't see the copy before :meth:`switch`; a run that fails
        leaves it unused.  Earlier merged folders are merged again while they are
        not larger than what is copied anyway, so a row is copied few times
        however often the store is merged.  None if there is nothing to merge.
        """
        now = self.manifest(spark)
        batches = self.open_batches(spark, now)
        if not batches:
            return None
        paths = [_fs_path(spark, f"{self.appends}/{b}") for b in batches]
        size, again = sum(fs.getContentSummary(path).getLength() for fs, path in paths), []
        for folder, held in sorted(now.folders.items(), key=lambda f: f[1]):
            if held > size:
                break
            size += held
            again.append(folder)
        merged = uuid.uuid4().hex
        files = max(1, -(-size // file_bytes))
        self._load(spark, again, batches).coalesce(files).write.format(self.fmt).save(f"{self.appends}/{_MERGED}/{merged}")
        kept = {folder: held for folder, held in now.folders.items() if folder not in again}
        return Manifest({**kept, merged: size}, now.batches + batches, now.version + 1)

    def switch(self, spark: SparkSession, manifest: Manifest) -> None:
        """Lets readers see the merged files of ``manifest``, in one step: its file gets its name once it is complete."""
        name = f"{self.appends}/{_MANIFESTS}/{manifest.version:012d}.json"
        fs, final = _fs_path(spark, name)
        _, draft = _fs_path(spark, f"{name}.{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(asdict(manifest)).encode()))
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another merge of {self.appends} has finished meanwhile; run this one again")

    def merge(self, spark: SparkSession, file_bytes: int = FILE_BYTES) -> None:
        """Merges the small files that appends left; run one merge at a time for a store."""
        manifest = self.prepare_merge(spark, file_bytes)
        if manifest:
            self.switch(spark, manifest)

    def batch_last_id(self, spark: SparkSession, batch: str) -> int | None:
        """The largest id batch ``batch`` recorded, from its own mark (NULL-free, or None)."""
        path = self._mark_path(batch)
        if not _exists(spark, path):
            return None
        top = spark.read.schema(_MARK_SCHEMA).parquet(path).agg(F.max("max_id")).first()[0]
        return int(top) if top is not None else None

    def appended(self, spark: SparkSession, batches: list[str] | None = None) -> DataFrame:
        """Rows this store's batches added (all, or only ``batches``), typed."""
        rows = self._with_batch(spark)
        rows = rows.where(F.col(BATCH_COLUMN) != F.lit(_EMPTY_BATCH))
        if batches is not None:
            rows = rows.where(F.col(BATCH_COLUMN).isin(*batches))
        return conform(rows, self.schema)

    def append(self, rows: DataFrame, batch: str) -> str:
        """Writes ``rows`` as batch ``batch``; a retry of the same batch replaces it.

        A batch that has been merged is closed: a retry leaves its rows as they are.
        The batch's largest id is recorded first: if the rows are then lost
        to a failure, later ids skip that range but never repeat an id.
        """
        if self.appends is None:
            raise ValueError("this store has no append folder")
        spark = rows.sparkSession
        target = f"{self.appends}/{BATCH_COLUMN}={batch}"
        if f"{BATCH_COLUMN}={batch}" in self.manifest(spark).batches:
            return target
        typed = conform(rows, self.schema).persist()
        try:
            if _exists(spark, f"{self.appends}/{_MARKS}"):
                self._write_mark(spark, batch, typed.agg(F.max("id")).first()[0])
            typed.write.mode("overwrite").format(self.fmt).save(target)
        finally:
            typed.unpersist()
        return target


def read_table(spark: SparkSession, source: str, table: str | None = None, id_column: str = "id",
               id_ranges: int | None = None, schema: T.StructType | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Reads a whole table, optionally as ``id_ranges`` parallel ranges of ``id_column``.

    For ``fmt="jdbc"`` (``source`` is the URL) Spark's partitioned JDBC read
    issues one range query per partition; its first and last ranges are
    open-ended, so rows outside the bounds (and NULL ids) still appear once.
    For files, each range is a filtered scan whose predicate reaches the
    Parquet reader, which skips row groups outside the range by their
    min/max statistics.
    """
    opts = dict(options or {})
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", table).options(**opts)
        if id_ranges and id_ranges > 1:
            bounds = (
                spark.read.format("jdbc").option("url", source).options(**opts)
                .option("query", f"SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}")
                .load().first()
            )
            if bounds is not None and bounds[0] is not None:
                reader = (reader.option("partitionColumn", id_column).option("lowerBound", str(bounds[0]))
                          .option("upperBound", str(bounds[1])).option("numPartitions", str(id_ranges)))
        return reader.load()
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(source)
    if not id_ranges or id_ranges <= 1:
        return df
    stats = df.agg(F.min(id_column).alias("lo"), F.max(id_column).alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return df
    lo, hi = int(stats["lo"]), int(stats["hi"])
    step = max(1, -(-(hi - lo + 1) // id_ranges))
    idc = F.col(id_column)
    pieces = []
    for i in range(id_ranges):
        start = lo + i * step
        cond = None
        if i > 0:
            cond = idc >= F.lit(start)
        if i < id_ranges - 1:
            upper = idc < F.lit(start + step)
            cond = upper if cond is None else cond & upper
        if i == 0:
            cond = cond | idc.isNull() if cond is not None else None
        pieces.append(df if cond is None else df.where(cond))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def replace_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replaces a table's whole contents (``overwrite``), dropping groups no longer present.

    Point it only at a table the calling job owns, such as a daily table it
    refreshes; the jobs in this package write into their own run folders.

    For ``fmt="jdbc"`` (``target`` is ``url#table``) Spark's JDBC writer
    truncates or recreates the table.
    """
    if fmt == "jdbc":
        url, table = target.split("#", 1)
        df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table).options(
            **(options or {})).save()
    else:
        df.write.mode("overwrite").format(fmt).options(**(options or {})).save(target)


def read_daily(spark: SparkSession, target: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(target)


def preview(df: DataFrame, n: int = 20, show: bool = True, order: list | None = None) -> DataFrame:
    """Up to ``n`` rows for inspection, printed when ``show`` is set.

    Without ``order`` the rows shown are any ``n``; with it, the first ``n``
    in that order (a top-k, not a full sort).
    """
    head = df.orderBy(*order).limit(n) if order else df.limit(n)
    if show:
        head.show(n, truncate=False)
    return head
