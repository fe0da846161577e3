"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.session import ensure_checkpoint_root, new_work_dir

# Bytes of text that one vectorised step works on; keeps its arrays within the
# processor's cache and a task's memory independent of the batch size.
STEP_BYTES = 1 << 20

# What a task holds of a table at once.  Spark's defaults suit short rows: 10,000 rows or 64 MB between
# it and Python, 4,096 rows when it reads Parquet and 128 MB when it writes it.
LONG_TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
                      "spark.sql.parquet.columnarReaderBatchSize": "512",
                      "parquet.block.size": str(16 << 20)}
# Longest text, in characters, that goes into a sample from which a model learns.
LEARN_LENGTH = 50_000

# Folders that ``staged`` has written during the present call of ``settled``, if there is one.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary(),
               "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a plain schema such as ``"doc_id long, text string"``."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in
                      (field.strip().split(" ") for field in schema.split(","))])


def as_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, *also: str) -> DataFrame:
    """``doc_id`` and ``text`` (NULL: empty) of each document, with the named columns.

    Rows without a ``doc_id`` are left out: nothing could be said about them.
    """
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"), *also)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the cluster's checkpoint folder and read back.

    Cuts the lineage where one result feeds several others.  Only a
    single-machine session without that setting gets a folder of its own.
    """
    spark = df.sparkSession
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        sc = spark.sparkContext
        if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
            ensure_checkpoint_root(spark, tempfile.mkdtemp(prefix="kinroll-"))
    path = new_work_dir(spark, name)
    written = _on_the_way.get()
    if written is not None:
        written.append(path)
    in_small_batches(df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, staged under ``name``, without the tables that ``make`` staged on the way.

    Those can take more room than the result, and nothing reads them once it is written.
    """
    written: list[str] = []
    token = _on_the_way.set(written)
    try:
        df = make()
    finally:
        _on_the_way.reset(token)
    result = staged(df, name)
    sc = df.sparkSession.sparkContext
    for folder in written:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
    return result


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after setting its session to ``LONG_TEXT_SETTINGS``."""
    for name, value in LONG_TEXT_SETTINGS.items():
        df.sparkSession.conf.set(name, value)
    return df


def map_batches(df: DataFrame, schema: str,
                function: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``df``, each cut into steps of about
    ``STEP_BYTES``; it returns the output columns as a dict of arrays."""
    form = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                yield as_batch(function(part), form)
        # A worker waits for further tasks, and would keep what Arrow has set aside.
        del batches
        pa.default_memory_pool().release_unused()

    return in_small_batches(df).mapInArrow(run, schema)


def steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``STEP_BYTES``, at least one row each."""
    rows = batch.num_rows
    if rows:
        size = max(1, rows * STEP_BYTES // max(1, batch.nbytes))
        for start in range(0, rows, size):
            yield batch.slice(start, size)


def held_out(doc_id: str = "doc_id", parts: int = 4):
    """Documents that no model learns from: a fixed one of ``parts``, by a hash of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 2


def drawn(share: float):
    """Whether a document is in a sample of this ``share``, by a hash of its id: the same ones on every run."""
    size = 1 << 62
    return F.xxhash64(F.col("doc_id"), F.lit("sample")).bitwiseAND(size - 1) < int(size * min(1.0, share))


def bounded_sample(df: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``; all, where there are fewer."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & drawn(per_label / n))
    return df.where(keep)


def learnable(text: str = "text"):
    """Texts that models may learn from: not NULL, and short enough for a sample of them to fit into memory."""
    return F.length(text) <= LEARN_LENGTH
