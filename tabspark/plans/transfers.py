"""Moving whole tabs and moving items between tabs, in command order.

A move depends on the state earlier moves left: a tab's current table, a
table freed by an earlier move, lines moved in before. These jobs therefore
run in rounds. A round rejects every pending command that can no longer
succeed and applies, set-wise, every command that no earlier pending one can
influence. Commands of one round either touch different tabs and tables or
use a shared table in ways that commute (several moves of items into the same
tab just add up), so the result equals applying all commands one by one in
seq order. The earliest pending command is never held back, so every round
makes progress. Only the tabs, lines and tables the commands touch are
carried through the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabspark.plans.base import JobResult, Scratch, flagged, max_id, reject_rows, typed
from tabspark.schemas import ORDER_ITEMS, POS_ORDERS
from tabspark.sources.snapshot import Snapshot


class _Rounds(Scratch):
    """The state carried from round to round, and what each round decided."""

    def __init__(self, spark, name: str):
        super().__init__(spark, name)
        self.verdict_paths: list[str] = []

    def decide(self, verdicts: DataFrame) -> DataFrame:
        """Like cut, for the commands decided in a round: the reason of each
        rejected one, the outcome of each applied one."""
        self.verdict_paths.append(f"{self.folder}/{self.tables}")
        return self.cut(verdicts)[0]

    def verdicts(self, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self.verdict_paths)


# How a command uses what a column names. Uses of one table in the same way
# commute, unless the way is 'alone'; a tab is always used alone.
ORDER_MOVE_USES = {"order_id": ("tab", "alone"), "src": ("table", "out"),
                   "target": ("table", "alone")}
ITEM_MOVE_USES = {"order_id": ("tab", "alone"), "src": ("table", "out"),
                  "target": ("table", "in")}


def _ready(pending: DataFrame, uses: dict[str, tuple[str, str]]) -> DataFrame:
    """Pending commands that share no tab or table with an earlier pending
    one, unless both use it in the same commuting way."""
    used = pending.select("seq", F.explode(F.array(*[
        F.struct(F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")).alias("key"),
                 F.lit(way).alias("way"))
        for column, (kind, way) in uses.items()])).alias("_u")).select("seq", "_u.key", "_u.way")
    first = used.groupBy("key").agg(
        F.min("seq").alias("_first"),
        F.min(F.when(F.col("way") != "in", F.col("seq"))).alias("_first_not_in"),
        F.min(F.when(F.col("way") != "out", F.col("seq"))).alias("_first_not_out"))
    rival = (F.when(F.col("way") == "in", F.col("_first_not_in"))
             .when(F.col("way") == "out", F.col("_first_not_out")).otherwise(F.col("_first")))
    held_back = used.join(first, "key").filter(rival < F.col("seq")).select("seq")
    return pending.join(held_back, "seq", "left_anti")


# --- whole tabs ----------------------------------------------------------------------

ORDER_MOVES = "seq bigint, reason string, order_id bigint, from_table_id bigint, to_table_id bigint"


def transfer_orders(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """Move whole tabs to tables that are 'empty' at that moment: the tab's
    table becomes the target, the target 'occupied' and the former table
    'empty' (a move to its own table leaves it 'empty'). Audit rows keep
    their table."""
    rounds = _Rounds(db.spark, "transfer_orders_rounds")
    c = (db.commands("move_order") if cmds is None
         else cmds.filter(F.col("command") == "move_order").dropDuplicates(["seq"]))
    c = (c.select("seq", "order_id", F.col("target_table_id").alias("target"))
         .join(flagged(db.pos_orders, "order_id", "_o"), "order_id", "left")
         .join(flagged(db.dining_tables, "target", "_t"), "target", "left"))
    reason = (F.when(F.col("order_id").isNull() | F.col("_o").isNull(), "order")
              .when(F.col("target").isNull() | F.col("_t").isNull(), "target"))
    c = c.withColumn("reason", reason)
    rounds.decide(c.filter(F.col("reason").isNotNull()).select("seq", "reason"))
    [pending] = rounds.cut(c.filter(F.col("reason").isNull()).select("seq", "order_id", "target"))
    [places] = rounds.cut(db.pos_orders.join(
        pending.select(F.col("order_id").alias("id")), "id", "left_semi")
        .select(F.col("id").alias("order_id"), F.col("table_id").alias("src")))
    involved = (pending.select(F.col("target").alias("id"))
                .unionByName(places.select(F.col("src").alias("id"))).distinct())
    [status] = rounds.cut(db.dining_tables.join(involved, "id", "left_semi")
                          .select("id", "status"))
    while not pending.isEmpty():
        moves = pending.join(places, "order_id").join(
            status.select(F.col("id").alias("target"), F.col("status").alias("_ts")), "target")
        # Only a tab that sits on a taken table can free it, by an earlier move.
        frees = moves.groupBy(F.col("src").alias("target")).agg(F.min("seq").alias("_freed_by"))
        moves = moves.join(frees, "target", "left").withColumn("reason", F.when(
            (F.col("_ts") != "empty")
            & (F.coalesce("_freed_by", F.col("seq")) >= F.col("seq")), "target not empty"))
        ready = _ready(moves.filter(F.col("reason").isNull()), ORDER_MOVE_USES)
        done = rounds.decide(
            moves.filter(F.col("reason").isNotNull())
            .unionByName(ready.filter(F.col("_ts") == "empty"))
            .select("seq", "reason", "order_id", F.col("src").alias("from_table_id"),
                    F.col("target").alias("to_table_id")))
        moved = done.filter(F.col("reason").isNull())
        marks = (moved.select(F.col("to_table_id").alias("id"), F.lit(1).alias("_rank"),
                              F.lit("occupied").alias("_s"))
                 .unionByName(moved.select(F.col("from_table_id").alias("id"),
                                           F.lit(2).alias("_rank"), F.lit("empty").alias("_s")))
                 .groupBy("id").agg(F.max_by("_s", "_rank").alias("_s")))
        places, status, pending = rounds.cut(
            places.join(moved.select("order_id", "to_table_id"), "order_id", "left")
            .select("order_id", F.coalesce("to_table_id", "src").alias("src")),
            status.join(marks, "id", "left").select("id", F.coalesce("_s", "status")
                                                    .alias("status")),
            pending.join(done.select("seq"), "seq", "left_anti"))
    decided = rounds.verdicts(ORDER_MOVES)
    orders = typed(db.pos_orders.join(places.select(F.col("order_id").alias("id"),
                                                    F.col("src").alias("_t")), "id", "left")
                   .withColumn("table_id", F.coalesce("_t", "table_id")), POS_ORDERS)
    return JobResult(decided.filter(F.col("reason").isNull()).drop("reason"),
                     reject_rows(decided.filter(F.col("reason").isNotNull()), "move_order",
                                 F.col("reason")),
                     {"pos_orders": orders, "dining_tables": _with_status(db, status)}, scratch=rounds)


def _with_status(db: Snapshot, status: DataFrame) -> DataFrame:
    return (db.dining_tables.join(status.select("id", F.col("status").alias("_s")), "id", "left")
            .select("id", "table_name", F.coalesce("_s", "status").alias("status")))


# --- items ---------------------------------------------------------------------------

ITEM_MOVES = ("seq bigint, reason string, source_order_id bigint, target_order_id bigint, "
              "units_moved bigint, value_moved decimal(31,2)")


def _decide_item_moves(pending: DataFrame, tabs: DataFrame, lines: DataFrame,
                       tab_base: int) -> DataFrame:
    """The item moves that a round decides: each with a reason if rejected,
    else with its target tab, the lines it takes from and what that leaves."""
    pending = pending.join(tabs.select(F.col("id").alias("order_id"),
                                       F.col("status").alias("_source")), "order_id")
    ready = _ready(pending.filter(F.col("_source") == "open"), ITEM_MOVE_USES)
    source_lines = lines.join(ready.select("order_id"), "order_id", "left_semi")
    taken = (ready.select("seq", "order_id", F.posexplode("items").alias("pos", "e"))
             .filter(F.col("e.id").isNotNull())
             .groupBy("seq", "order_id", F.col("e.id").alias("line_id"))
             .agg(F.sum(F.coalesce(F.col("e.paid_qty"), F.lit(0))).alias("units"),
                  F.min("pos").alias("pos"))
             .join(source_lines.select(F.col("id").alias("line_id"), "order_id", "product_id",
                                       "price_at_time", "quantity"), ["line_id", "order_id"])
             .groupBy("seq").agg(
                 F.max(F.col("units") > F.col("quantity")).alias("_too_many"),
                 F.sum("units").alias("units_moved"),
                 F.sum(F.col("units") * F.col("price_at_time")).alias("value_moved"),
                 F.collect_list(F.when(F.col("units") != 0, F.struct(
                     "line_id", "pos", "product_id", "price_at_time", "units"))).alias("taken")))
    held = source_lines.groupBy("order_id").agg(F.sum("quantity").alias("_held"))
    open_tabs = (tabs.filter(F.col("status") == "open").groupBy(F.col("table_id").alias("target"))
                 .agg(F.max("id").alias("_existing")))
    decided = (pending.filter(F.col("_source") != "open").unionByName(ready)
               .join(taken, "seq", "left").join(held, "order_id", "left")
               .join(open_tabs, "target", "left")
               .withColumn("reason", F.when(F.col("_source") != "open", "source not open")
                           .when(F.col("_too_many"), "quantity")))
    opener = F.min(F.when(F.col("reason").isNull(), F.col("seq"))).over(
        Window.partitionBy("target"))
    units = F.coalesce("units_moved", F.lit(0)).cast("bigint")
    return (decided.withColumn("_opener", opener).select(
        "seq", "reason", "ts", "user_id", "src", "target", "taken",
        F.col("order_id").alias("source_order_id"),
        F.coalesce("_existing", F.lit(tab_base + 1) + F.col("_opener")).cast("bigint")
        .alias("target_order_id"),
        (F.col("_existing").isNull() & (F.col("seq") == F.col("_opener"))).alias("opens"),
        units.alias("units_moved"),
        F.coalesce("value_moved", F.lit(0)).cast("decimal(31,2)").alias("value_moved"),
        (F.coalesce("_held", F.lit(0)) - units <= 0).alias("empties")))


def _lines_after(lines: DataFrame, moved: DataFrame, line_base: int, stride: int) -> DataFrame:
    """Units leave their lines, which go at zero, and join the target tab's
    line of the same product and price (lowest id), or a new one."""
    taken = moved.select("seq", "ts", "target_order_id", F.explode("taken").alias("_l")) \
        .select("seq", "ts", "target_order_id", "_l.*")
    losses = taken.groupBy(F.col("line_id").alias("id")).agg(F.sum("units").alias("_loss"))
    like = ["target_order_id", "product_id", "price_at_time"]
    into = lines.withColumnRenamed("order_id", "target_order_id").groupBy(*like).agg(
        F.min("id").alias("_into"))
    at = F.struct("seq", "pos")
    joined = (taken.groupBy(*like).agg(F.sum("units").alias("units"), F.min(at).alias("_at"),
                                       F.min_by("ts", at).alias("created_at"))
              .join(into, like, "left"))
    new_lines = joined.filter(F.col("_into").isNull()).select(
        (F.lit(line_base + 1) + F.col("_at.seq") * stride + F.col("_at.pos")).alias("id"),
        F.col("target_order_id").alias("order_id"), "product_id",
        F.col("units").alias("quantity"), F.lit(0).alias("paid_quantity"), "price_at_time",
        F.lit(None).alias("note"), F.lit(None).alias("added_by"), "created_at")
    gains = joined.filter(F.col("_into").isNotNull()).select(
        F.col("_into").alias("id"), F.col("units").alias("_gain"))
    kept = (lines.join(gains, "id", "left").join(losses, "id", "left")
            .withColumn("quantity", F.col("quantity") + F.coalesce("_gain", F.lit(0))
                        - F.coalesce("_loss", F.lit(0)))
            .filter(F.col("_loss").isNull() | (F.col("quantity") != 0)))
    return typed(kept, ORDER_ITEMS).unionByName(typed(new_lines, ORDER_ITEMS))


def _tabs_after(tabs: DataFrame, moved: DataFrame) -> DataFrame:
    """Totals change by the value moved; a source left without units closes."""
    opened = moved.filter("opens").select(
        F.col("target_order_id").alias("id"), F.col("target").alias("table_id"), "user_id",
        F.lit(None).alias("customer_id"), F.lit(0).alias("total_price"),
        F.lit(0).alias("discount"), F.lit(0).alias("paid_amount"), F.lit("open").alias("status"),
        F.col("ts").alias("created_at"), F.lit(None).alias("closed_at"))
    change = (moved.select(F.col("source_order_id").alias("id"),
                           (-F.col("value_moved")).alias("_v"),
                           F.when(F.col("empties"), F.col("ts")).alias("_closed"))
              .unionByName(moved.select(F.col("target_order_id").alias("id"),
                                        F.col("value_moved").alias("_v"),
                                        F.lit(None).cast("timestamp_ntz").alias("_closed")))
              .groupBy("id").agg(F.sum("_v").alias("_v"), F.max("_closed").alias("_closed")))
    return typed(tabs.unionByName(typed(opened, POS_ORDERS)).join(change, "id", "left")
                 .withColumn("total_price", F.col("total_price") + F.coalesce("_v", F.lit(0)))
                 .withColumn("status", F.when(F.col("_closed").isNotNull(), "paid")
                             .otherwise(F.col("status")))
                 .withColumn("closed_at", F.coalesce("_closed", "closed_at")), POS_ORDERS)


def transfer_items(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """Move chosen units of lines from an open tab to the open tab (highest
    id) of another table, opening one for the acting user if there is none.
    Entries naming lines not on the source tab are skipped and a line listed
    twice moves the sum; a sum above the line's quantity rejects the command,
    a sum of 0 moves nothing and a negative one moves units back. Moved units
    join the target's line with the same product and price (lowest id) or a
    new line without note, adder or paid units. Both totals change by the
    value moved; a source left without units becomes 'paid' and frees its
    table. Nothing is logged."""
    rounds = _Rounds(db.spark, "transfer_items_rounds")
    c = (db.commands("move_items") if cmds is None
         else cmds.filter(F.col("command") == "move_items").dropDuplicates(["seq"]))
    c = (c.select("seq", "ts", "user_id", "order_id", F.col("target_table_id").alias("target"),
                  "items")
         .join(flagged(db.pos_orders, "order_id", "_o", F.col("table_id").alias("src")),
               "order_id", "left")
         .join(flagged(db.dining_tables, "target", "_t"), "target", "left"))
    reason = (F.when(F.col("order_id").isNull() | F.col("_o").isNull(), "source")
              .when(F.col("target").isNull() | F.col("_t").isNull(), "target")
              .when(F.col("target") == F.col("src"), "target"))
    c = c.withColumn("reason", reason)
    rounds.decide(c.filter(F.col("reason").isNotNull()).select("seq", "reason"))
    [pending] = rounds.cut(c.filter(F.col("reason").isNull()).select(
        "seq", "ts", "user_id", "order_id", "src", "target", "items"))
    tab_base, line_base = max_id(db.pos_orders), max_id(db.order_items)
    stride = int(pending.agg(F.max(F.size("items"))).first()[0] or 0) + 1

    involved = (pending.select(F.col("src").alias("table_id"))
                .unionByName(pending.select(F.col("target").alias("table_id"))).distinct())
    named = pending.select(F.col("order_id").alias("id"), F.lit(True).alias("_named")).distinct()
    [tabs] = rounds.cut(typed(
        db.pos_orders.join(named, "id", "left").join(
            involved.withColumn("_near", F.lit(True)), "table_id", "left")
        .filter("_named OR (_near AND status = 'open')"), POS_ORDERS))
    lines, status = rounds.cut(
        typed(db.order_items.join(tabs.select(F.col("id").alias("order_id")), "order_id",
                                  "left_semi"), ORDER_ITEMS),
        db.dining_tables.join(involved.select(F.col("table_id").alias("id")), "id", "left_semi")
        .select("id", "status"))
    while not pending.isEmpty():
        done = rounds.decide(_decide_item_moves(pending, tabs, lines, tab_base))
        moved = done.filter(F.col("reason").isNull())
        marks = (moved.filter("opens").select(F.col("target").alias("id"),
                                              F.lit("occupied").alias("_s"))
                 .unionByName(moved.filter("empties").select(F.col("src").alias("id"),
                                                             F.lit("empty").alias("_s")))
                 .distinct())
        lines, tabs, status, pending = rounds.cut(
            _lines_after(lines, moved, line_base, stride), _tabs_after(tabs, moved),
            status.join(marks, "id", "left").select("id", F.coalesce("_s", "status")
                                                    .alias("status")),
            pending.join(done.select("seq"), "seq", "left_anti"))

    decided = rounds.verdicts(ITEM_MOVES)
    tab_ids = tabs.select("id")
    orders = db.pos_orders.join(tab_ids, "id", "left_anti").unionByName(tabs)
    items = (db.order_items.join(tab_ids.select(F.col("id").alias("order_id")), "order_id",
                                 "left_anti").unionByName(lines))
    return JobResult(decided.filter(F.col("reason").isNull()).drop("reason"),
                     reject_rows(decided.filter(F.col("reason").isNotNull()), "move_items",
                                 F.col("reason")),
                     {"pos_orders": orders, "order_items": items,
                      "dining_tables": _with_status(db, status)}, scratch=rounds)
