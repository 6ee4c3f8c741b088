"""What the venue's past shows: prices over time, busy hours, products bought together, shifts, and cancels that came
after a payment. Long histories of one product, user or tab are worked out in slots of time (see ``timeline``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark.operators.timeline import numbered_runs, running
from tabspark.sources.snapshot import Snapshot

TAB_BLOCK = 500  # products of one tab that are paired with the others in one task


def price_history(db: Snapshot) -> DataFrame:
    """The periods in which a product was sold at one price, from the audit log: unbroken runs of adds, in order of
    time, then id. A price that comes back starts a new period. Adds without a product are left out."""
    def same_price(before):
        return F.col("price") == before("price")

    adds = db.once("item_logs", (F.col("action") == "add") & F.col("product_id").isNotNull()).select(
        "product_id", F.col("price_at_time").alias("price"), "logged_at", "id", "quantity",
        F.date_trunc("hour", "logged_at").alias("hour"))
    # First the runs within each hour, which are few, then the runs of these.
    hourly = numbered_runs(adds, ["product_id", "hour"], ["logged_at", "id"], same_price) \
        .groupBy("product_id", "hour", "run", "price").agg(
            F.min("logged_at").alias("first_sold_at"), F.max("logged_at").alias("last_sold_at"),
            F.sum("quantity").alias("units")).withColumnRenamed("run", "hour_run")
    return numbered_runs(hourly, ["product_id"], ["hour", "hour_run"], same_price) \
        .groupBy("product_id", F.col("run").alias("period_no"), "price").agg(
            F.min("first_sold_at").cast("timestamp_ntz").alias("first_sold_at"),
            F.max("last_sold_at").cast("timestamp_ntz").alias("last_sold_at"), F.sum("units").alias("units"))


def busy_hours(db: Snapshot) -> DataFrame:
    """Per clock hour in which a tab was opened or closed: how many were, and the most tabs open at one moment of the
    hour, those of earlier hours and days included. A tab closing at the second another opens doesn't overlap it. Tabs
    that close no later than they open are left out."""
    tabs = db.pos_orders.where("closed_at is null or closed_at > created_at")
    moments = tabs.select(F.explode(F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closed_at").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("m")) \
        .select("m.*").where("at is not null").groupBy("at").agg(
            F.sum("opened").alias("opened"), F.sum("closed").alias("closed")) \
        .withColumns({"hour_start": F.date_trunc("hour", "at").cast("timestamp_ntz"),
                      "open": F.col("opened") - F.col("closed")})
    hours = _swept(moments)
    # The tabs open when an hour begins are those that all earlier hours left open, summed month by month.
    carried = running(hours.withColumn("since", F.col("left_open")), [], F.date_trunc("month", "hour_start"),
                      ["hour_start"], sums=("since",))
    begins = F.col("since") - F.col("left_open")
    return carried.select("hour_start", "tabs_opened", "tabs_closed", (begins + F.col("most")).alias("peak_open"))


def _swept(moments: DataFrame) -> DataFrame:
    """Per hour: tabs opened and closed, how many more are open at its end than at its start (left_open), and how many
    more than at its start were open at its fullest moment (most; below 0 if tabs closed just as the hour struck)."""
    level = F.sum("open").over(Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    struck = F.min("at") == F.col("hour_start")  # then the count before isn't one of this hour
    return moments.withColumn("level", level).groupBy("hour_start").agg(
        F.sum("opened").alias("tabs_opened"), F.sum("closed").alias("tabs_closed"), F.sum("open").alias("left_open"),
        F.when(struck, F.max("level")).otherwise(F.greatest(F.max("level"), F.lit(0))).alias("most"))


def bought_together(db: Snapshot) -> DataFrame:
    """Every two products that share a tab: the tabs that hold both and each, and how many times more often than by
    chance they meet. Tabs with very many products are paired block by block, in separate tasks."""
    lines = db.order_items.select("order_id", "product_id").distinct()
    sizes = lines.groupBy("order_id").agg(F.ceil(F.count("*") / TAB_BLOCK).cast("int").alias("blocks"))
    placed = lines.join(sizes, "order_id")
    one = placed.select("order_id", F.col("product_id").alias("product_a"),
                        F.pmod(F.hash("product_id"), F.col("blocks")).alias("block"))
    other = placed.select("order_id", F.col("product_id").alias("product_b"),
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = one.join(other, ["order_id", "block"]).where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count("*").alias("tabs_together"))
    each = lines.groupBy("product_id").agg(F.count("*").alias("tabs"))
    tabs = sizes.agg(F.count("*").alias("all_tabs"))  # one row
    return pairs.join(each.toDF("product_a", "tabs_a"), "product_a").join(each.toDF("product_b", "tabs_b"), "product_b") \
        .crossJoin(F.broadcast(tabs)).select(
            "product_a", "product_b", "tabs_together", "tabs_a", "tabs_b",
            (F.col("tabs_together").cast("double") * F.col("all_tabs") / (F.col("tabs_a").cast("double") * F.col("tabs_b")))
            .alias("lift"))


def staff_shifts(db: Snapshot, pause: str = "4 hours") -> DataFrame:
    """Each user's working shifts: actions (tabs opened, audit rows) that follow one another with at most ``pause``
    between them, with what was opened, added and cancelled in the shift."""
    logs = db.once("item_logs")
    is_add, value = F.col("action") == "add", F.col("quantity") * F.col("price_at_time")
    counts = ("tabs_opened", "units_added", "value_added", "cancels")
    actions = db.pos_orders.select("user_id", F.col("created_at").alias("at"), F.lit(1).alias("tabs_opened")).unionByName(
        logs.select("user_id", F.col("logged_at").alias("at"), F.when(is_add, F.col("quantity")).alias("units_added"),
                    F.when(is_add, value).alias("value_added"),
                    F.when(F.col("action") == "cancel", 1).alias("cancels")), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in counts]
    moments = actions.groupBy("user_id", F.col("at").alias("shift_start")).agg(*sums).withColumns(
        {"shift_end": F.col("shift_start"), "day": F.to_date("shift_start")})

    def soon(before):
        return F.col("shift_start") <= before("shift_end") + F.expr(f"INTERVAL {pause}")

    def joined(df: DataFrame, *keys: str) -> DataFrame:
        return numbered_runs(df, [*keys], ["shift_start"], soon).groupBy(*keys, "run").agg(
            F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"), *sums).drop("run")

    # First within each day, then across midnight.
    return joined(joined(moments, "user_id", "day"), "user_id").select(
        "user_id", "shift_start", "shift_end", *(F.coalesce(c, F.lit(0)).cast(
            "decimal(31,2)" if c == "value_added" else "bigint").alias(c) for c in counts))


def cancels_after_payment(db: Snapshot) -> DataFrame:
    """Cancelled items of tabs on which money had been paid at or before that moment: what was cancelled, the sum paid
    and the last payment by then, and whether the tab had been closed."""
    cancels = db.once("item_logs", F.col("action") == "cancel").select(
        "id", "order_id", "user_id", "product_name", (F.col("quantity") * F.col("price_at_time")).alias("amount"),
        "logged_at", F.col("logged_at").alias("at"), F.lit(1).alias("rank"))
    paid = db.once("payments", F.col("payment_method") != "discount").join(cancels, "order_id", "left_semi").select(
        "order_id", F.col("created_at").alias("at"), F.lit(0).alias("rank"), F.col("amount").alias("paid_before"),
        F.col("created_at").alias("last_paid_at"))
    seen = running(cancels.unionByName(paid, allowMissingColumns=True), ["order_id"], F.to_date("at"),
                   ["at", "rank"], sums=("paid_before",), tops=("last_paid_at",))
    closed = db.pos_orders.select(F.col("id").alias("order_id"), "closed_at")
    return seen.where("rank = 1 and last_paid_at is not null").join(closed, "order_id", "left").select(
        "id", "order_id", "user_id", "product_name", F.col("amount").cast("decimal(21,2)").alias("amount"), "logged_at",
        F.col("paid_before").cast("decimal(20,2)").alias("paid_before"), "last_paid_at",
        F.coalesce(F.col("closed_at") < F.col("logged_at"), F.lit(False)).alias("after_close"))


# --- reference SQL (DuckDB dialect), used by the tests ---------------------------

PRICE_HISTORY_SQL = """
WITH adds AS (SELECT DISTINCT * FROM item_logs WHERE action = 'add' AND product_id IS NOT NULL),
marked AS (SELECT *, CASE WHEN price_at_time = lag(price_at_time) OVER w THEN 0 ELSE 1 END AS starts
           FROM adds WINDOW w AS (PARTITION BY product_id ORDER BY logged_at, id)),
periods AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY logged_at, id) AS n FROM marked)
SELECT product_id, CAST(n AS BIGINT) AS period_no, min(price_at_time) AS price, min(logged_at) AS first_sold_at,
       max(logged_at) AS last_sold_at, CAST(sum(quantity) AS BIGINT) AS units
FROM periods GROUP BY product_id, n
"""

BUSY_HOURS_SQL = """
WITH tabs AS (SELECT * FROM pos_orders WHERE closed_at IS NULL OR closed_at > created_at),
moments AS (SELECT created_at AS t, 1 AS o, 0 AS c FROM tabs
            UNION ALL SELECT closed_at, 0, 1 FROM tabs WHERE closed_at IS NOT NULL),
hours AS (SELECT date_trunc('hour', t) AS hour_start, sum(o) AS opened, sum(c) AS closed FROM moments GROUP BY 1),
points AS (SELECT t, sum(o) - sum(c) AS step FROM (
               SELECT * FROM moments UNION ALL SELECT hour_start, 0, 0 FROM hours) GROUP BY t),
levels AS (SELECT t, sum(step) OVER (ORDER BY t) AS n FROM points)
SELECT CAST(h.hour_start AS TIMESTAMP) AS hour_start, CAST(h.opened AS BIGINT) AS tabs_opened,
       CAST(h.closed AS BIGINT) AS tabs_closed, CAST(max(l.n) AS BIGINT) AS peak_open
FROM hours h JOIN levels l ON date_trunc('hour', l.t) = h.hour_start GROUP BY ALL
"""

BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_items),
each AS (SELECT product_id, count(*) AS n FROM lines GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
          FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.n AS tabs_together, a.n AS tabs_a, b.n AS tabs_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM lines) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN each a ON a.product_id = product_a JOIN each b ON b.product_id = product_b
"""

STAFF_SHIFTS_SQL = """
WITH logs AS (SELECT DISTINCT * FROM item_logs),
actions AS (
  SELECT user_id, created_at AS t, 1 AS opened, 0 AS units, 0 AS value, 0 AS cancels FROM pos_orders
  UNION ALL
  SELECT user_id, logged_at, 0, CASE WHEN action = 'add' THEN quantity ELSE 0 END,
         CASE WHEN action = 'add' THEN quantity * price_at_time ELSE 0 END, CAST(action = 'cancel' AS INT) FROM logs),
marked AS (SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 4 HOURS
                          THEN 0 ELSE 1 END AS starts FROM actions),
shifts AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t) AS n FROM marked)
SELECT user_id, min(t) AS shift_start, max(t) AS shift_end, CAST(sum(opened) AS BIGINT) AS tabs_opened,
       CAST(sum(units) AS BIGINT) AS units_added, CAST(sum(value) AS DECIMAL(31, 2)) AS value_added,
       CAST(sum(cancels) AS BIGINT) AS cancels
FROM shifts GROUP BY user_id, n
"""

CANCELS_AFTER_PAYMENT_SQL = """
WITH cancels AS (SELECT DISTINCT * FROM item_logs WHERE action = 'cancel'),
paid AS (SELECT DISTINCT * FROM payments WHERE payment_method <> 'discount')
SELECT c.id, c.order_id, c.user_id, c.product_name, c.quantity * c.price_at_time AS amount, c.logged_at,
       sum(p.amount) AS paid_before, max(p.created_at) AS last_paid_at,
       coalesce(o.closed_at < c.logged_at, false) AS after_close
FROM cancels c JOIN paid p ON p.order_id = c.order_id AND p.created_at <= c.logged_at
LEFT JOIN pos_orders o ON o.id = c.order_id GROUP BY ALL
"""
