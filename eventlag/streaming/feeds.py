"""Structured Streaming ingest of the quote feed and the rate payloads.

Both streams keep exactly the batch result whatever the arrival order or
batch split, because the state they keep is an order-independent pick:

* quotes: per (symbol, month) the valid row with the greatest
  (quoted_at, least quote_id), i.e. the month's last timestamp, first delivery;
* payloads: per (series_id, month) the non-missing value from the greatest
  (fetched_at, payload_id).

Each is a streaming ``groupBy().agg(max_by(...))`` in update mode: the state
store holds one buffer per key (bounded by the size of the monthly table),
late rows update their key, and every micro-batch upserts the changed keys
into a versioned table through ``foreachBatch``. Progress and state live in
the checkpoint folder, so a restart neither loses nor double counts rows;
replaying a micro-batch rewrites the same rows, so the upsert is idempotent.
Invalid input is written to a quarantine sink by a second, append-only
query with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.functions.columns import month_start
from eventlag.operators import quotes as qt
from eventlag.operators import rates as rt
from eventlag.sources.raw import PAYLOADS, QUOTES
from eventlag.sources.tables import VersionedTable


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def quotes_monthly_close_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Maintain month-end closes per symbol from quote files arriving in ``source``.

    ``source`` is a folder or a pattern of files and folders.

    ``file_glob`` optionally restricts which file names in it belong to the feed.
    Runs the stream until all available files are processed and returns the
    current monthly table (symbol, date, close, last_quoted_at).
    """
    reader = spark.readStream.schema(QUOTES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)

    rejects = qt.quote_rejects(raw)
    _run(
        rejects.writeStream.format("parquet").option("path", f"{table_root}/quote_rejects").outputMode("append"),
        f"{checkpoint_root}/quote_rejects",
    )

    valid = qt.clean_quotes(raw)
    order = F.struct(F.col("quoted_at"), F.bitwise_not("quote_id"))
    monthly = valid.groupBy("symbol", month_start("quoted_at").alias("date")).agg(
        F.max_by(F.struct("close", "quoted_at"), order).alias("w")
    )
    table = VersionedTable(spark, f"{table_root}/monthly_close")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "symbol", "date", F.col("w.close").alias("close"), F.col("w.quoted_at").alias("last_quoted_at")
        )
        table.upsert(rows, ["symbol", "date"])

    _run(monthly.writeStream.outputMode("update").foreachBatch(upsert), f"{checkpoint_root}/monthly_close")
    return table.read() or spark.createDataFrame(
        [], "symbol STRING, date DATE, close DOUBLE, last_quoted_at TIMESTAMP_NTZ"
    )


def payload_rate_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Maintain the monthly rate table from payload files arriving in ``source``, a folder or a pattern.

    The latest fetch (fetched_at, then payload_id) wins per series and
    month, whatever order payloads arrive in. Returns (series_id, date, rate).
    """
    reader = spark.readStream.schema(PAYLOADS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)

    _run(
        rt.payload_rejects(raw).writeStream.format("parquet").option("path", f"{table_root}/payload_rejects")
        .outputMode("append"),
        f"{checkpoint_root}/payload_rejects",
    )

    cands = rt.rate_candidates(raw)
    latest = cands.groupBy("series_id", "date").agg(
        F.max_by(F.struct("rate", "fetched_at", "payload_id"), F.struct("fetched_at", "payload_id")).alias("w")
    )
    table = VersionedTable(spark, f"{table_root}/rate_monthly")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select("series_id", "date", F.col("w.rate").alias("rate")), ["series_id", "date"])

    _run(latest.writeStream.outputMode("update").foreachBatch(upsert), f"{checkpoint_root}/rate_monthly")
    return table.read() or spark.createDataFrame([], "series_id STRING, date DATE, rate DOUBLE")
