"""Structured Streaming jobs over landing folders of Parquet files.

Every job declares its input schema, keeps its progress (and any state, such as the keys
already seen) in a checkpoint folder, and writes each micro-batch with ``foreachBatch`` to
a folder named by the batch id in overwrite mode.  A batch replayed after a failure or a
restart therefore replaces its own output instead of adding a second copy, and the sink
as a whole holds every result exactly once.  Repeats are removed with streaming
de-duplication on the key, whose state lives in the checkpoint; there is no lateness
cut-off, so a repeat is recognised however late it arrives.

Because that state grows with every distinct key, stateful jobs keep it in the RocksDB
state store (on executor disk, with changelog checkpoints) unless the session already names
a store; the default store holds every key in executor heap.  The store in use is recorded
in the checkpoint, so a restarted query keeps the one it started with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwright.plans.duration import score_requests
from tripwright.plans.trips import split_trip_lines
from tripwright.sources.trip_csv import parse_trip_lines


_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def _state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store for keyed state, unless the session chose a store."""
    if not spark.conf.get(_STORE_KEY, ""):
        spark.conf.set(_STORE_KEY, _ROCKSDB_STORE)
        if not spark.conf.get(_CHANGELOG_KEY, ""):
            spark.conf.set(_CHANGELOG_KEY, "true")


def _run(query_writer, checkpoint: str, available_now: bool = True):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All batches of a sink, without the batch folder column."""
    try:
        df = spark.read.schema(StructType([*schema.fields])).parquet(f"{sink}/batch=*")
    except Exception:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def score_request_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, schema: StructType,
    intercept: float, weights: Sequence[float], files_per_batch: int = 1,
) -> DataFrame:
    """Score JSON requests as files land; each distinct request_id is written once."""
    _state_on_disk(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    fresh = stream.dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        score_requests(batch, intercept, list(weights)).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    _run(fresh.writeStream.foreachBatch(write), checkpoint)
    out = "request_id bigint, received_at timestamp_ntz, predictions array<double>, error string"
    return read_sink(spark, sink, StructType.fromDDL(out))


def ingest_trip_csv_stream(
    spark: SparkSession, source: str, good_sink: str, bad_sink: str, checkpoint: str, schema: StructType,
    files_per_batch: int = 1,
) -> DataFrame:
    """Type raw export lines as files land; malformed lines go to their own sink.

    A file arrives whole, so its header line is in the same micro-batch as its data.
    The file source records the files it has read in the checkpoint and never reads a
    file twice.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both sinks read the classified lines, so no line is parsed again for a filter or a sink.
        parsed = parse_trip_lines(batch).persist()
        good, bad = split_trip_lines(parsed)
        good.write.mode("overwrite").parquet(f"{good_sink}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{bad_sink}/batch={batch_id}")
        parsed.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)
    try:
        return spark.read.parquet(f"{good_sink}/batch=*").drop("batch")
    except Exception:
        return spark.createDataFrame([], good_schema())


def good_schema() -> StructType:
    from tripwright.sources.trip_csv import TRIP_FIELDS
    ddl = ", ".join(["file_name string", "line_no bigint", *[f"{n} {t}" for n, t in TRIP_FIELDS]])
    return StructType.fromDDL(ddl)


def stream_duration_by_gender(
    spark: SparkSession, source: str, table: str, checkpoint: str, schema: StructType, files_per_batch: int = 1,
) -> DataFrame:
    """Distinct trips and mean duration per gender, kept up to date as trip files land.

    Trip ids already seen are state in the checkpoint, so a repeat never counts twice; the
    complete result is rewritten to ``table`` after every batch.
    """
    _state_on_disk(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    trips = stream.select("trip_id", "gender", "trip_duration").dropDuplicates(["trip_id"])
    agg = trips.groupBy("gender").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.col("trip_duration").cast("double")).alias("avg_trip_duration")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(table).select(F.col("gender").cast("string"), F.col("trips").cast("bigint"), "avg_trip_duration")
