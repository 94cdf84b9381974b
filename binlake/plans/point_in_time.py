"""Answers that depend on where in the log, or on which day, a row stood.

* the state of all tables at the end of one source transaction;
* every bill-line change with its contract as it stood at that moment;
* the net effect of each day on every replicated row;
* the changes that undo a span of transactions.

All of them work on distinct changes in log order, so arrival order and repeated
deliveries do not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binlake.functions import images as im
from binlake.operators import changelog as cl
from binlake.operators.ordered import log_bucket, neighbor
from binlake.plans.sql_common import DISTINCT_CHANGES_SQL
from binlake.session import new_work_dir
from binlake.sinks import versions
from binlake.sources.tables import read_feed, read_table


def _written_image():
    """The image whose id a change writes or removes: before for deletes, else after."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


# ------------------------------------------------------- end of a transaction

#: The default transaction is the last one committed before this time (UTC).
DEFAULT_COMMITTED_BEFORE = "2024-03-12 12:00:00"


def transaction_end(feed: DataFrame, gtid: str | None = None, committed_before: str = DEFAULT_COMMITTED_BEFORE):
    """Log position ``(file, pos, row)`` of a transaction's last change.

    Without ``gtid`` it is the transaction of the last log change committed
    before ``committed_before``, or the point before the whole log if there is
    none. Raises ``ValueError`` if a given transaction is not in the feed.
    Copies share their position, so the plain maximum needs no de-duplication.
    """
    log = feed.where(F.col("op").isin(*cl.LOG_OPS))
    last = F.max(cl.seq_struct()).alias("at")
    if gtid is None:
        cutoff = dt.datetime.fromisoformat(committed_before).replace(tzinfo=dt.timezone.utc).timestamp() * 1000
        found = log.where(F.col("source_ts_ms") < F.lit(int(cutoff))).agg(
            last, F.max_by("gtid", cl.seq_struct()).alias("gtid")).first()
        if found["at"] is None:
            return {"file": "", "pos": 0, "row": 0}
        if found["gtid"] is None:  # a change without gtid is a transaction of its own
            return found["at"]
        gtid = found["gtid"]
    at = log.where(F.col("gtid") == gtid).agg(last).first()["at"]
    if at is None:
        raise ValueError(f"transaction {gtid!r} is not in the feed")
    return at


def applied_changes(flat: DataFrame, within) -> DataFrame:
    """Distinct changes that can be applied, with the ``id`` that each writes or removes.

    A null id leaves out a snapshot read, or the whole transaction of a log change.
    """
    changes = cl.distinct_changes(flat, where=within).withColumn("id", im.integer_field(_written_image(), "id"))
    torn = changes.where(F.col("id").isNull() & (F.col("op") != "r") & F.col("gtid").isNotNull()).select(
        F.col("gtid").alias("_torn")).distinct()
    return changes.where(F.col("id").isNotNull()).join(
        torn, (F.col("gtid") == F.col("_torn")) & (F.col("op") != "r"), "left_anti")


def state_at_transaction(feed: DataFrame, gtid: str | None = None) -> DataFrame:
    """Rows of every table once the given transaction, and all before it, have been applied.

    ``feed`` holds raw envelopes. A change with a null id leaves out its whole
    transaction, so no transaction is ever applied in part; a snapshot read
    with a null id leaves out only itself. Log changes without a position
    belong to no point of the log and are left out.
    """
    flat = cl.flatten_source(feed)
    end = transaction_end(flat, gtid)
    position = F.struct(F.lit(end["file"]).alias("file"), F.lit(end["pos"]).cast("bigint").alias("pos"),
                        F.lit(end["row"]).cast("int").alias("row"))
    whole = applied_changes(flat, (F.col("op") == "r") | (F.col("file").isNotNull() & (cl.seq_struct() <= position)))
    payload = F.struct("op", "file", "pos", "row", F.col("after").alias("json"))
    return (whole.groupBy("table", "id").agg(F.max_by(payload, cl.seq_struct()).alias("_w"))
            .select("table", "id", "_w.*").where(F.col("op") != "d"))


def transaction_consistent_state(spark: SparkSession, folder: str, gtid: str | None = None) -> DataFrame:
    """State of the payment tables as of the end of one source transaction, never half of one."""
    return state_at_transaction(read_table(spark, folder, "pay_feed"), gtid)


TRANSACTION_CONSISTENT_STATE_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL.replace("cdc_feed", "pay_feed")}),
k AS (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END ->> '$.id' AS BIGINT) AS id FROM ch),
cut AS (SELECT arg_max(gtid, (file, pos, "row")) AS gtid FROM ch
        WHERE op <> 'r' AND ts_ms < epoch_ms(TIMESTAMP '2024-03-12 12:00:00')),
upto AS (SELECT max((file, pos, "row")) AS spot FROM ch WHERE op <> 'r' AND gtid = (SELECT gtid FROM cut)),
torn AS (SELECT gtid FROM k WHERE op <> 'r' AND id IS NULL AND gtid IS NOT NULL),
w AS (SELECT "table", id, arg_max(op, (file, pos, "row")) AS op, max((file, pos, "row")) AS spot,
             arg_max_null(after, (file, pos, "row")) AS json
      FROM k WHERE id IS NOT NULL AND (op = 'r' OR ((file, pos, "row") <= (SELECT spot FROM upto)
                                                     AND (gtid IS NULL OR gtid NOT IN (SELECT gtid FROM torn))))
      GROUP BY "table", id)
SELECT "table", id, op, spot[1] AS file, spot[2] AS pos, spot[3] AS "row", json FROM w WHERE op <> 'd'
"""


# ------------------------------------------------------------ undoing a span

def _millis(utc: str) -> int:
    return round(dt.datetime.fromisoformat(utc).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def undo_span(feed: DataFrame, since: str, until: str) -> DataFrame:
    """Changes that put back every row touched by the transactions committed from ``since`` up to ``until`` (UTC).

    The state before the span's first transaction and the state after its last come from one aggregation over the log.
    ``changed_since`` marks rows that a later change names, so that someone can look before they are put back.
    """
    flat = cl.flatten_source(feed)
    log = flat.where(F.col("op").isin(*cl.LOG_OPS) & F.col("file").isNotNull())
    at = cl.seq_struct()
    ends = log.where((F.col("source_ts_ms") >= _millis(since)) & (F.col("source_ts_ms") < _millis(until))).agg(
        F.min(at).alias("first"), F.max(at).alias("last"),
        F.min_by("gtid", at).alias("first_gtid"), F.max_by("gtid", at).alias("last_gtid")).first()

    def place(found) -> F.Column:
        names = ("file", "pos", "row")
        return F.struct(*[F.lit(found and found[n]).cast(t).alias(n) for n, t in zip(names, ("string", "bigint", "int"))])

    first, last = ends["first"], ends["last"]
    if ends["first_gtid"] is not None:
        first = log.where(F.col("gtid") == ends["first_gtid"]).agg(F.min(at)).first()[0]
    if ends["last_gtid"] is not None:
        last = log.where(F.col("gtid") == ends["last_gtid"]).agg(F.max(at)).first()[0]
    read = F.col("op") == "r"
    changes = applied_changes(flat, read | (F.col("file").isNotNull() & F.lit(first is not None)))
    until_last = read | (at <= place(last))
    ids = F.when(until_last, F.array("id")).otherwise(F.array_compact(F.array(
        im.integer_field("before", "id"), im.integer_field("after", "id"))))
    image = F.struct((F.col("op") != "d").alias("present"), F.col("after").alias("json"))
    rows = changes.select("table", F.explode(ids).alias("id"), at.alias("at"), image.alias("image"),
                          until_last.alias("in_new"), (read | (at < place(first))).alias("in_old"))
    states = rows.groupBy("table", "id").agg(
        F.max_by(F.when(F.col("in_old"), F.col("image")), F.when(F.col("in_old"), F.col("at"))).alias("old"),
        F.max_by(F.when(F.col("in_new"), F.col("image")), F.when(F.col("in_new"), F.col("at"))).alias("new"),
        F.bool_or(~F.col("in_new")).alias("changed_since"))
    was, now = F.coalesce("old.present", F.lit(False)), F.coalesce("new.present", F.lit(False))
    differs = ~F.col("old.json").eqNullSafe(F.col("new.json")) & (
        F.size(im.differing_fields(im.image_map("old.json"), im.image_map("new.json"))) > 0)
    action = F.when(was & ~now, "insert").when(~was & now, "delete").when(was & now & differs, "update")
    return states.select("table", "id", action.alias("action"), F.when(was, F.col("old.json")).alias("json"),
                         "changed_since").where(F.col("action").isNotNull())


def undo_transactions(spark: SparkSession, folder: str, since: str = "2024-03-12 09:00:00",
                      until: str = "2024-03-12 11:00:00") -> DataFrame:
    """Repair of the payment tables after a faulty release: what puts its rows back as they were."""
    return undo_span(read_table(spark, folder, "pay_feed"), since, until)


UNDO_TRANSACTIONS_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL.replace("cdc_feed", "pay_feed")}),
k AS (SELECT *, (file, pos, "row") AS spot, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END ->> '$.id' AS BIGINT) AS id FROM ch),
span AS (SELECT arg_min(gtid, spot) AS a, arg_max(gtid, spot) AS b FROM k
         WHERE op <> 'r' AND ts_ms >= epoch_ms(TIMESTAMP '2024-03-12 09:00:00') AND ts_ms < epoch_ms(TIMESTAMP '2024-03-12 11:00:00')),
ends AS (SELECT min(spot) FILTER (gtid = a) AS lo, max(spot) FILTER (gtid = b) AS hi FROM k, span WHERE op <> 'r'),
good AS (SELECT * FROM k WHERE id IS NOT NULL AND (op = 'r' OR gtid IS NULL OR gtid NOT IN (
           SELECT gtid FROM k WHERE op <> 'r' AND id IS NULL AND gtid IS NOT NULL))),
old AS (SELECT "table", id, arg_max(op, spot) AS op, arg_max_null(after, spot) AS json FROM good, ends
        WHERE op = 'r' OR spot < lo GROUP BY ALL HAVING arg_max(op, spot) <> 'd'),
new AS (SELECT "table", id, arg_max(op, spot) AS op, arg_max_null(after, spot) AS json FROM good, ends
        WHERE op = 'r' OR spot <= hi GROUP BY ALL HAVING arg_max(op, spot) <> 'd'),
later AS (SELECT "table", TRY_CAST(before ->> '$.id' AS BIGINT) AS id FROM good, ends WHERE op <> 'r' AND spot > hi
          UNION SELECT "table", TRY_CAST(after ->> '$.id' AS BIGINT) FROM good, ends WHERE op <> 'r' AND spot > hi)
SELECT "table", id, CASE WHEN new.op IS NULL THEN 'insert' WHEN old.op IS NULL THEN 'delete' ELSE 'update' END AS action,
       old.json AS json, ("table", id) IN (SELECT ("table", id) FROM later WHERE id IS NOT NULL) AS changed_since
FROM old FULL JOIN new USING ("table", id) WHERE old.op IS NULL OR new.op IS NULL OR old.json <> new.json
"""


# ----------------------------------------------------- contract of a bill line

def lines_with_contract(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each line change with the latest contract change at or before its log position.

    Both inputs are distinct changes. Lines and contracts become one ordered
    log per contract id, scanned in slices of the log, so a contract that
    changes all the time is spread over many tasks.
    """
    line = lines.select(
        "msg_key", "file", "pos", "row", im.integer_field(F.col("after"), "data_id").alias("data_id"),
        F.lit(1).alias("_side"), F.lit(None).cast(
            "struct<contract_file:string,contract_pos:bigint,contract_row:int,cust:bigint,contract_status:string,"
            "deleted:boolean>").alias("_contract"))
    deleted = F.col("op") == "d"
    contract = contracts.select(
        "msg_key", "file", "pos", "row", im.integer_field(_written_image(), "id").alias("data_id"),
        F.lit(0).alias("_side"),
        F.struct(F.col("file").alias("contract_file"), F.col("pos").alias("contract_pos"),
                 F.col("row").alias("contract_row"), im.integer_field(F.col("after"), "cust").alias("cust"),
                 F.get_json_object("after", "$.status").alias("contract_status"), deleted.alias("deleted"))
        .alias("_contract"))
    log = line.unionByName(contract).where(F.col("data_id").isNotNull())
    found = neighbor(log, ["data_id"], [*cl.LOG_ORDER, "_side", "msg_key"], log_bucket(), F.col("_contract"), "_c",
                     where=F.col("_side") == 0)
    live = F.when(~F.col("_c.deleted"), F.col("_c"))
    return found.where(F.col("_side") == 1).select(
        "msg_key", "file", "pos", "row", "data_id",
        *[live[c].alias(c) for c in ("contract_file", "contract_pos", "contract_row", "cust", "contract_status")])


def lines_with_contract_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every written bill line with its contract as the log had it then; lines without a live contract are kept."""
    flat = cl.flatten_source(read_feed(spark, folder))
    shop = F.col("db") == "shop"
    return lines_with_contract(
        cl.distinct_changes(flat, ops=cl.WRITE_OPS, where=shop & (F.col("table") == "data_detail")),
        cl.distinct_changes(flat, where=shop & (F.col("table") == "data")))


_INTEGER_SQL = "CASE WHEN json_type({0}, '$.{1}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({0} ->> '$.{1}' AS BIGINT) END"

LINES_WITH_CONTRACT_AS_OF_SQL = f"""
WITH ch AS (SELECT *, (file, pos, "row") AS spot FROM ({DISTINCT_CHANGES_SQL}) WHERE db = 'shop'),
l AS (SELECT *, {_INTEGER_SQL.format("after", "data_id")} AS data_id FROM ch
      WHERE "table" = 'data_detail' AND op IN ('r', 'c', 'u')),
c AS (SELECT *, CASE WHEN op = 'd' THEN {_INTEGER_SQL.format("before", "id")}
                     ELSE {_INTEGER_SQL.format("after", "id")} END AS id
      FROM ch WHERE "table" = 'data'),
p AS (SELECT l.msg_key, l.file, l.pos, l."row", l.data_id,
             arg_max({{'op': c.op, 'file': c.file, 'pos': c.pos, 'row': c."row", 'after': c.after}}, c.spot) AS w
      FROM l LEFT JOIN c ON c.id = l.data_id AND c.spot <= l.spot
      WHERE l.data_id IS NOT NULL GROUP BY ALL)
SELECT msg_key, file, pos, "row", data_id,
       CASE WHEN w.op <> 'd' THEN w.file END AS contract_file, CASE WHEN w.op <> 'd' THEN w.pos END AS contract_pos,
       CASE WHEN w.op <> 'd' THEN w."row" END AS contract_row,
       CASE WHEN w.op <> 'd' THEN {_INTEGER_SQL.format("w.after", "cust")} END AS cust,
       CASE WHEN w.op <> 'd' THEN w.after ->> '$.status' END AS contract_status
FROM p
"""


# ---------------------------------------------------------- net effect of a day

DELTA_SCHEMA = "id string, change string, json string, table string, day date"


def net_changes(changes: DataFrame) -> DataFrame:
    """One row per (table, id, day) on which the row's state differs from the day before.

    Each day is first reduced to its last change per row, so even a row that
    changes all the time enters the comparison of days with one row a day.
    """
    day = F.to_date(F.timestamp_millis("source_ts_ms"))
    last = F.struct(cl.seq_struct().alias("seq"), (F.col("op") != "d").alias("present"), F.col("after").alias("json"))
    daily = (changes.select("table", im.id_text(_written_image()).alias("id"), day.alias("day"), last.alias("last"))
             .where(F.col("id").isNotNull() & F.col("day").isNotNull())
             .groupBy("table", "id", "day").agg(F.max_by("last", "last.seq").alias("last")))
    days = Window.partitionBy("table", "id").orderBy("day")
    state = daily.withColumn("now", F.max_by("last", "last.seq").over(days.rowsBetween(Window.unboundedPreceding, 0)))
    state = state.withColumn("then", F.lag("now").over(days))
    here, before = F.col("now.present"), F.coalesce(F.col("then.present"), F.lit(False))
    differs = (F.col("now.json") != F.col("then.json")) & (
        F.size(im.differing_fields(im.image_map("now.json"), im.image_map("then.json"))) > 0)
    change = (F.when(here & ~before, "insert").when(~here & before, "delete")
              .when(here & before & differs, "update"))
    return state.select("id", change.alias("change"), F.when(here, F.col("now.json")).alias("json"), "table", "day").where(
        F.col("change").isNotNull())


def write_daily_deltas(deltas: DataFrame, root: str) -> None:
    """One folder per table and day; Spark splits a large day over several writers.

    Every export is a version of its own, which readers see once it is complete. So a day on which a late change undid
    everything is gone from the next export.
    """
    spark, version = deltas.sparkSession, versions.new_version(root, "deltas")
    deltas.hint("rebalance", "table", "day").write.partitionBy("table", "day").parquet(version)
    versions.switch(spark, root, version)


def daily_net_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily delta export of the tables captured from the start; applying all days in order gives the replicas."""
    root = root or new_work_dir(spark, "daily-deltas")
    tables = read_table(spark, folder, "source_tables").where(
        (F.col("db") == "shop") & F.col("registered") & F.col("added_at").isNull())
    names = [r["table_name"] for r in tables.select("table_name").distinct().collect()]  # the capture list is short
    changes = cl.distinct_changes(cl.flatten_source(read_feed(spark, folder)),
                                  where=(F.col("db") == "shop") & F.col("table").isin(*names))
    write_daily_deltas(net_changes(changes), root)
    return spark.read.schema(DELTA_SCHEMA).parquet(versions.current_version(spark, root)).select("table", "id", "day", "change", "json")


DAILY_NET_CHANGES_SQL = f"""
WITH ch AS (SELECT *, (file, pos, "row") AS spot, CASE WHEN op = 'd' THEN before ELSE after END ->> '$.id' AS id,
                   make_timestamp(ts_ms * 1000)::DATE AS day
            FROM ({DISTINCT_CHANGES_SQL}) WHERE db = 'shop' AND "table" IN (
              SELECT table_name FROM source_tables WHERE db = 'shop' AND registered AND added_at IS NULL)),
days AS (SELECT DISTINCT "table", day FROM ch WHERE day IS NOT NULL),
state AS (SELECT ch."table", ch.id, days.day, arg_max(op, spot) <> 'd' AS present, arg_max_null(after, spot) AS json
          FROM ch JOIN days ON days."table" = ch."table" AND ch.day <= days.day WHERE id IS NOT NULL GROUP BY ALL),
pair AS (SELECT *, coalesce(lag(present) OVER w, false) AS was, lag(json) OVER w AS old
         FROM state WINDOW w AS (PARTITION BY "table", id ORDER BY day))
SELECT "table", id, day, CASE WHEN NOT was THEN 'insert' WHEN NOT present THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN present THEN json END AS json
FROM pair WHERE present <> was OR (present AND json <> old)
"""
