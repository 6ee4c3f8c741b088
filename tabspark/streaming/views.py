"""Live versions of the floor, takings and ledger views.

The file sources keep their progress in the checkpoint, so a restart resumes
where the last run stopped without losing or repeating rows. Repeated ids are
dropped with Spark's streaming deduplication; it keeps no watermark, because
rows may arrive days late and must still count exactly once (the state store
holds the ids seen, spread over the shuffle partitions). Aggregates are kept
as Spark streaming state and written in full at each trigger, which is small:
one row per day and method, or per customer.

A tab's state depends on the order of its commands, so that view stores the
commands and replays only the tabs a micro-batch touched, with the batch code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tabspark.sources.sinks import path_exists
from tabspark.sources.snapshot import load_snapshot
from tabspark.streaming.sources import VersionedTable, read_stream


def _start(stream, checkpoint: str, available_now: bool, processing_time: str | None):
    w = stream.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def revenue_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None
                   ) -> StreamingQuery:
    """Daily takings per method (all five, 'discount' included), each payment
    id once, late rows included; the full table is rewritten per trigger."""
    pays = read_stream(spark, source, "payments").dropDuplicates(["id"])
    agg = (pays.groupBy(F.to_date("created_at").alias("day"), "payment_method")
           .agg(F.sum("amount").cast("decimal(20,2)").alias("amount"),
                F.count(F.lit(1)).alias("payments")))
    stream = agg.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _start(stream, checkpoint, available_now, processing_time)


def balance_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None
                   ) -> StreamingQuery:
    """Running ledger balance per customer (debts − collections), each entry once."""
    ledger = read_stream(spark, source, "customer_transactions").dropDuplicates(["id"])
    agg = (ledger.groupBy("customer_id")
           .agg(F.coalesce(F.sum(F.when(F.col("type") == "debt", F.col("amount"))), F.lit(0))
                .cast("decimal(20,2)").alias("debt"),
                F.coalesce(F.sum(F.when(F.col("type") == "payment", F.col("amount"))), F.lit(0))
                .cast("decimal(20,2)").alias("collected"))
           .withColumn("balance", (F.col("debt") - F.col("collected")).cast("decimal(21,2)")))
    stream = agg.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _start(stream, checkpoint, available_now, processing_time)


def ingest_stream(spark: SparkSession, source: str, table: str, sink: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None
                  ) -> StreamingQuery:
    """Append a table's stream to ``sink`` (Parquet file sink, exactly once),
    each id once, with every column and type unchanged."""
    rows = read_stream(spark, source, table).dropDuplicates(["id"])
    stream = rows.writeStream.format("parquet").outputMode("append").option("path", sink)
    return _start(stream, checkpoint, available_now, processing_time)


# --- tab state from commands ------------------------------------------------------

STORE_BUCKETS = 64


def _append_new(batch: DataFrame, store: str) -> DataFrame:
    """Add the batch's unseen commands to the store and return the stored
    commands of the tabs it names. Commands lie in buckets by a hash of their
    tab, and only the buckets that the batch touches are read."""
    spark = batch.sparkSession
    batch = batch.dropDuplicates(["seq"]).withColumn(
        "bucket", F.pmod(F.xxhash64("order_id"), F.lit(STORE_BUCKETS)).cast("int"))
    buckets = [r.bucket for r in batch.select("bucket").distinct().collect()]
    schema = batch.schema

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(store).filter(F.col("bucket").isin(buckets))

    if path_exists(spark, store):
        fresh = batch.join(stored().select("bucket", "seq"), ["bucket", "seq"], "left_anti")
    else:
        fresh = batch
    (fresh.select(*schema.names).repartition("bucket")
     .write.mode("append").partitionBy("bucket").parquet(store))
    touched = batch.select(F.col("order_id").alias("_tab")).distinct()
    return stored().join(touched, F.col("order_id").eqNullSafe(F.col("_tab")),
                         "left_semi").drop("bucket")


def order_state_stream(spark: SparkSession, snapshot: str, source: str, work: str,
                       available_now: bool = True, processing_time: str | None = None
                       ) -> StreamingQuery:
    """Live tab state from the command stream, equal to replay_orders over
    the commands seen so far. Each micro-batch stores its unseen seq values,
    then replays the tabs it touched from the snapshot with all their stored
    commands, in seq order. The tabs' new states and rejects replace their
    former ones, so a late command can turn a reject into an acceptance."""
    from tabspark.plans.replay import REPLAY_KINDS, replay_orders

    result = VersionedTable(f"{work}/state", ["order_id"])
    rejects = VersionedTable(f"{work}/rejects", ["order_id"])

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        cmds = _append_new(batch.filter(F.col("command").isin(*REPLAY_KINDS)),
                           f"{work}/commands")
        states, refused = replay_orders(load_snapshot(batch.sparkSession, snapshot), cmds)
        result.write(states, batch_id)
        rejects.write(cmds.select("order_id", "seq").join(
            refused.select("seq", F.struct("seq", "command", "reason").alias("_r")), "seq", "left")
            .groupBy("order_id").agg(F.collect_list("_r").alias("rejects")), batch_id)

    stream = read_stream(spark, source, "pos_commands").writeStream.foreachBatch(batch_fn)
    return _start(stream, f"{work}/checkpoint", available_now, processing_time)


def read_order_state(spark: SparkSession, work: str) -> DataFrame:
    return VersionedTable(f"{work}/state", ["order_id"]).read(spark)


def read_order_rejects(spark: SparkSession, work: str) -> DataFrame:
    """seq, command and reason of every command rejected as things stand."""
    return (VersionedTable(f"{work}/rejects", ["order_id"]).read(spark)
            .select(F.inline("rejects")))


# --- idle alerts ------------------------------------------------------------------

IDLE_LEVELS = (("yellow", 30), ("red", 60))


def _due_alerts(clocks: DataFrame, as_of) -> DataFrame:
    """A 'yellow' alert is due 30 minutes after a clock's start and a 'red'
    one after 60, if the clock stops strictly later. A clock that still runs
    (stop NULL) raises those due up to and including ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    levels = F.array(*[F.struct(F.lit(level).alias("level"), (
        F.col("start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("alert_at"))
        for level, minutes in IDLE_LEVELS])
    return (clocks.select("order_id", "table_id", "stop", F.inline(levels))
            .filter((F.col("stop") > F.col("alert_at")) | (
                F.col("stop").isNull()
                & (F.col("alert_at") <= F.lit(as_of).cast("timestamp_ntz"))))
            .drop("stop"))


def idle_alerts(lines: DataFrame, tabs: DataFrame, as_of) -> DataFrame:
    """Idle alerts due up to ``as_of``. Each distinct line time of a tab
    starts a clock; the tab's next line time, else its closing time, stops it."""
    starts = lines.select("order_id", F.col("created_at").alias("start")).distinct()
    following = F.lead("start").over(Window.partitionBy("order_id").orderBy("start"))
    return _due_alerts(
        starts.withColumn("_next", following)
        .join(tabs.select(F.col("id").alias("order_id"), "table_id", "closed_at"), "order_id")
        .withColumn("stop", F.coalesce("_next", "closed_at")), as_of)


def idle_clock_stream(spark: SparkSession, source: str, work: str,
                      available_now: bool = True, processing_time: str | None = None
                      ) -> StreamingQuery:
    """Keeps every tab's idle clocks from the streams of lines and tabs: its
    line times and its closing, where a later row that closes the tab replaces
    the open one. They are streaming state, so a micro-batch reads no history
    and writes only the tabs it touched. read_idle_alerts derives the alerts."""
    lines = read_stream(spark, source, "order_items").select(
        "order_id", F.col("created_at").alias("start"),
        F.lit(None).cast("struct<closed_at:timestamp_ntz,table_id:bigint>").alias("tab"))
    tabs = read_stream(spark, source, "pos_orders").select(
        F.col("id").alias("order_id"), F.lit(None).cast("timestamp_ntz").alias("start"),
        F.struct("closed_at", "table_id").alias("tab"))
    clocks = lines.unionByName(tabs).groupBy("order_id").agg(
        F.collect_set("start").alias("starts"), F.max("tab").alias("tab"))
    table = VersionedTable(f"{work}/clocks", ["order_id"])
    stream = clocks.writeStream.outputMode("update").foreachBatch(table.write)
    return _start(stream, f"{work}/checkpoint", available_now, processing_time)


def read_idle_alerts(spark: SparkSession, work: str, as_of) -> DataFrame:
    """The alerts due up to ``as_of``, also those that fell due since the last
    row arrived."""
    tabs = VersionedTable(f"{work}/clocks", ["order_id"]).read(spark).filter("tab IS NOT NULL")
    starts = tabs.withColumn("starts", F.array_sort("starts"))
    clocks = starts.select("order_id", "tab", "starts", F.posexplode("starts").alias("n", "start"))
    return _due_alerts(clocks.select(
        "order_id", "tab.table_id", "start",
        F.coalesce(F.get("starts", F.col("n") + 1), "tab.closed_at").alias("stop")), as_of)


# --- reference SQL (DuckDB dialect) of the final results, used by the tests -------

REVENUE_SQL = """
WITH pays AS (SELECT DISTINCT * FROM payments)
SELECT CAST(created_at AS DATE) AS day, payment_method, sum(amount) AS amount,
       count(*) AS payments
FROM pays GROUP BY 1, 2
"""

BALANCES_SQL = """
SELECT customer_id,
       coalesce(sum(amount) FILTER (WHERE type = 'debt'), 0) AS debt,
       coalesce(sum(amount) FILTER (WHERE type = 'payment'), 0) AS collected,
       coalesce(sum(amount) FILTER (WHERE type = 'debt'), 0)
         - coalesce(sum(amount) FILTER (WHERE type = 'payment'), 0) AS balance
FROM (SELECT DISTINCT * FROM customer_transactions) t GROUP BY customer_id
"""

INGESTED_PAYMENTS_SQL = "SELECT DISTINCT * FROM payments"
INGESTED_ITEM_LOGS_SQL = "SELECT DISTINCT * FROM item_logs"
