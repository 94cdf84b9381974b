"""Audits of the change feed: per-row lifecycles, arrival reversals, image
profiles, update diffs, lost-change detection, schema validation, snapshot
hand-off checks and key-change chains.

Questions about a row's *previous* or *next* change use
:func:`binlake.operators.ordered.neighbor`, which splits each row key's history
into log-position buckets so a hot row does not serialise on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.operators.joins import join_null_safe
from binlake.functions import images as im
from binlake.functions.temporal import timestamp_of
from binlake.functions.types import KIND_BY_TYPE
from binlake.operators import changelog as cl
from binlake.operators.ordered import checkpointed, log_bucket, neighbor
from binlake.plans.sql_common import DISTINCT_CHANGES_SQL
from binlake.session import new_work_dir
from binlake.sources.tables import read_feed, read_table

ROW_KEY = ["db", "table", "msg_key"]


def _changes(spark: SparkSession, folder: str, ops=cl.ROW_OPS, where=None) -> DataFrame:
    return cl.distinct_changes(cl.flatten_source(read_feed(spark, folder)), ops=ops, where=where)


# ---------------------------------------------------------------- lifecycles

def key_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per row key: first/last change time, change and delete counts, re-inserts
    (creates whose previous change was a delete) and whether it ends deleted."""
    ch = _changes(spark, folder).select(*ROW_KEY, *cl.LOG_ORDER, "op", "source_ts_ms")  # no images in the checkpoint
    ch = neighbor(ch, ROW_KEY, cl.LOG_ORDER, log_bucket(), F.col("op"), "prev_op")
    return ch.groupBy(*ROW_KEY).agg(
        F.timestamp_millis(F.min("source_ts_ms")).alias("first_ts"),
        F.timestamp_millis(F.max("source_ts_ms")).alias("last_ts"),
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "d", 1)).alias("deletes"),
        F.count(F.when((F.col("op") == "c") & (F.col("prev_op") == "d"), 1)).alias("reinserts"),
        (F.max_by("op", cl.seq_struct()) == "d").alias("deleted"))


KEY_LIFECYCLE_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL}),
o AS (SELECT *, lag(op) OVER (PARTITION BY db, "table", msg_key ORDER BY file, pos, "row") AS prev_op FROM ch)
SELECT db, "table", msg_key, make_timestamp(min(ts_ms) * 1000) AS first_ts,
       make_timestamp(max(ts_ms) * 1000) AS last_ts, count(*) AS changes,
       count(*) FILTER (WHERE op = 'd') AS deletes,
       count(*) FILTER (WHERE op = 'c' AND prev_op = 'd') AS reinserts,
       arg_max(op, (file, pos, "row")) = 'd' AS deleted
FROM o GROUP BY ALL
"""


def out_of_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive changes of one row whose arrival order reverses the log order."""
    ch = _changes(spark, folder).select(*ROW_KEY, *cl.LOG_ORDER, "arrival_ts")
    nxt = F.struct("file", "pos", "row", "arrival_ts")
    ch = neighbor(ch, ROW_KEY, cl.LOG_ORDER, log_bucket(), nxt, "next", direction="next")
    rev = ch.where(F.col("next.arrival_ts") < F.col("arrival_ts"))
    return rev.select(
        "db", "table", "msg_key", F.col("file").alias("first_file"), F.col("pos").alias("first_pos"),
        F.col("row").alias("first_row"), F.col("next.file").alias("second_file"),
        F.col("next.pos").alias("second_pos"), F.col("next.row").alias("second_row"),
        cl.ms_between(F.col("arrival_ts"), F.col("next.arrival_ts")).alias("gap_ms"))


OUT_OF_ORDER_KEYS_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL}),
o AS (SELECT *, lead(file) OVER w AS f2, lead(pos) OVER w AS p2, lead("row") OVER w AS r2,
             lead(arrival_ts) OVER w AS a2
      FROM ch WINDOW w AS (PARTITION BY db, "table", msg_key ORDER BY file, pos, "row"))
SELECT db, "table", msg_key, file AS first_file, pos AS first_pos, "row" AS first_row,
       f2 AS second_file, p2 AS second_pos, r2 AS second_row,
       (epoch_us(arrival_ts) - epoch_us(a2)) // 1000 AS gap_ms
FROM o WHERE a2 < arrival_ts
"""


# ------------------------------------------------------------------ profiles

def _sides(ch: DataFrame) -> DataFrame:
    """One row per non-null image with its side ('before' or 'after')."""
    side = F.explode(F.array(F.struct(F.lit("before").alias("side"), F.col("before").alias("image")),
                             F.struct(F.lit("after").alias("side"), F.col("after").alias("image"))))
    return ch.select("*", side.alias("_s")).select("*", "_s.side", "_s.image").drop("_s").where(
        F.col("image").isNotNull())


def image_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and side: images, and for each field how often present and null."""
    imgs = _sides(_changes(spark, folder).select(*ROW_KEY, "before", "after"))
    counts = imgs.groupBy("db", "table", "side").agg(F.count(F.lit(1)).alias("images"))
    fields = (imgs.select("db", "table", "side", F.explode(F.from_json("image", "map<string,string>"))
                          .alias("field", "value"))
              .groupBy("db", "table", "side", "field")
              .agg(F.count(F.lit(1)).alias("present"), F.count(F.when(F.col("value").isNull(), 1)).alias("nulls")))
    return join_null_safe(fields, counts, ["db", "table", "side"]).select(
        "db", "table", "side", "field", "images", "present", "nulls")


IMAGE_FIELD_PROFILE_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL}),
i AS (SELECT db, "table", 'before' AS side, before AS image FROM ch WHERE before IS NOT NULL
      UNION ALL SELECT db, "table", 'after', after FROM ch WHERE after IS NOT NULL),
n AS (SELECT db, "table", side, count(*) AS images FROM i GROUP BY ALL),
f AS (SELECT db, "table", side, k AS field, json_type(image, '$."' || k || '"') = 'NULL' AS is_null
      FROM (SELECT *, unnest(json_keys(image)) AS k FROM i))
SELECT f.db, f."table", f.side, field, images, count(*) AS present, count(*) FILTER (WHERE is_null) AS nulls
FROM f JOIN n ON f.db IS NOT DISTINCT FROM n.db AND f."table" IS NOT DISTINCT FROM n."table" AND f.side = n.side
GROUP BY f.db, f."table", f.side, field, images
"""


# --------------------------------------------------------------------- diffs

def update_column_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct update: the sorted fields whose values changed."""
    ch = _changes(spark, folder, ops=("u",))
    return ch.select(*ROW_KEY, "file", "pos", "row",
                     im.differing_fields(im.image_map("before"), im.image_map("after")).alias("changed_fields"))


def changelog_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Updates and deletes whose before image differs from the row's previous after image.

    The previous writing change is located with an ordered neighbour scan that
    carries only its log position; its image is then fetched with an equi-join
    on the full change key, which is unique, so no hot key is involved.
    """
    base = checkpointed(_changes(spark, folder).select(*ROW_KEY, "file", "pos", "row", "op", "before", "after"))
    pos = F.struct(F.col("file").alias("p_file"), F.col("pos").alias("p_pos"), F.col("row").alias("p_row"))
    ch = neighbor(base.drop("after"), ROW_KEY, cl.LOG_ORDER, log_bucket(), pos, "prev",
                  where=F.col("op").isin(*cl.WRITE_OPS), checkpoint=False)
    checked = ch.where(F.col("op").isin("u", "d") & F.col("prev").isNotNull()).select(
        *ROW_KEY, "file", "pos", "row", "before", "prev.p_file", "prev.p_pos", "prev.p_row")
    writers = base.where(F.col("op").isin(*cl.WRITE_OPS)).select(
        *ROW_KEY, F.col("file").alias("p_file"), F.col("pos").alias("p_pos"), F.col("row").alias("p_row"),
        F.col("after").alias("prev_after"))
    joined = join_null_safe(checked, writers, [*ROW_KEY, "p_file", "p_pos", "p_row"])
    diff = im.differing_fields(im.image_map("before"), im.image_map("prev_after"))
    return (joined.select(*ROW_KEY, "file", "pos", "row", diff.alias("differing_fields"))
            .where(F.size("differing_fields") > 0))


# --------------------------------------------------------------- validation

def declared_kind(column_type):
    base = F.lower(F.regexp_extract(column_type, r"^\s*([A-Za-z]+)", 1))
    expr = F.lit(None).cast("string")
    for pattern, kind in reversed(KIND_BY_TYPE):
        expr = F.when(base.rlike(pattern), F.lit(kind)).otherwise(expr)
    return expr


def kind_matches(value, kind):
    k = im.kind_of(value)
    return (F.when(kind == "integer", k.rlike(im.INTEGER_KIND))
            .when(kind == "number", k.rlike(im.NUMERIC_KIND))
            .when(kind == "string", k == "STRING")
            .when(kind == "boolean", k == "BOOLEAN")
            .otherwise(F.lit(True)))


def declared_columns(columns: DataFrame) -> DataFrame:
    """Declared columns folded into one array per table: ``(db, table, declared)``."""
    return (columns.select("db", F.col("table_name").alias("table"),
                           F.struct(F.col("column_name").alias("name"),
                                    declared_kind(F.col("column_type")).alias("kind")).alias("c"))
            .groupBy("db", "table").agg(F.collect_list("c").alias("declared")))


def finding_array(image, declared, reasons=("null_key", "missing_field", "unknown_field", "bad_value")):
    """Findings of one image as ``array<struct<column, reason>>`` (empty when clean).

    A null or absent id is the only finding of its image.
    """
    return im.once(im.image_map(image), lambda m: _findings(m, declared, reasons))


def _findings(m, declared, reasons):
    keys = F.map_keys(m)
    idv = im.field(m, "id")
    null_key = idv.isNull() | F.is_variant_null(idv)

    def finding(column, reason):
        return F.struct(column.alias("column"), F.lit(reason).alias("reason"))

    parts = []
    if "missing_field" in reasons:
        parts.append(F.transform(F.filter(declared, lambda d: ~F.array_contains(keys, d["name"])),
                                 lambda d: finding(d["name"], "missing_field")))
    if "unknown_field" in reasons:
        parts.append(F.transform(F.filter(keys, lambda k: ~F.exists(declared, lambda d: d["name"] == k)),
                                 lambda k: finding(k, "unknown_field")))
    if "bad_value" in reasons:
        parts.append(F.transform(
            F.filter(declared, lambda d: F.array_contains(keys, d["name"])
                     & ~F.is_variant_null(F.try_element_at(m, d["name"]))
                     & ~kind_matches(F.try_element_at(m, d["name"]), d["kind"])),
            lambda d: finding(d["name"], "bad_value")))
    rest = F.concat(*parts) if parts else F.array().cast("array<struct<column:string,reason:string>>")
    if "null_key" not in reasons:
        return F.when(null_key, F.array().cast("array<struct<column:string,reason:string>>")).otherwise(rest)
    return F.when(null_key, F.array(finding(F.lit("id"), "null_key"))).otherwise(rest)


def with_declared(df: DataFrame, columns: DataFrame) -> DataFrame:
    """Attach each table's declared columns. The catalog is broadcast: it is small, and few tables hold most rows."""
    return df.join(F.broadcast(declared_columns(columns)), ["db", "table"])


def image_findings(images: DataFrame, columns: DataFrame) -> DataFrame:
    """Check images (``db``, ``table``, ``side``, ``image`` ...) against declared columns.

    Each image is checked with higher-order functions over its table's
    declared columns; only findings are exploded into rows.
    """
    checked = with_declared(images, columns)
    return (checked.select("*", F.explode(finding_array(F.col("image"), F.col("declared"))).alias("_f"))
            .select("*", "_f.column", "_f.reason").drop("_f", "declared"))


def validate_envelopes(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Null keys, missing and unknown fields and wrongly typed values in row images.

    Every finding is written once to ``quarantine`` (a fresh folder under the
    checkpoint root by default) together with the failing change's identity
    and image, partitioned by table; the result is read back from there.
    """
    ch = _changes(spark, folder)
    imgs = _sides(ch.select(*ROW_KEY, "file", "pos", "row", "feed_offset", "before", "after"))
    found = image_findings(imgs, read_table(spark, folder, "source_columns"))
    quarantine = quarantine or new_work_dir(spark, "envelope_quarantine")
    found = found.select("feed_offset", *ROW_KEY, "file", "pos", "row", "side", "column", "reason", "image")
    found.write.mode("overwrite").partitionBy("db", "table").parquet(quarantine)
    return spark.read.schema(found.schema).parquet(quarantine).select("feed_offset", "db", "table", "side", "column", "reason")


# --------------------------------------------------------- snapshot hand-off

SNAPSHOT_FIELDS = ("name", "phone", "level", "balance", "tags", "vip", "created_at", "updated_at")


def handoff_differences(snapshot: DataFrame, first_changes: DataFrame) -> DataFrame:
    """Fields where a row's first logged before image disagrees with its snapshot."""
    m = im.image_map("before")

    def img(name, typ):
        return F.try_variant_get(im.field(m, name), "$", typ)

    pairs = {
        "name": img("name", "string").eqNullSafe(F.col("name")),
        "phone": img("phone", "string").eqNullSafe(F.col("phone")),
        "level": img("level", "bigint").eqNullSafe(F.col("level").cast("bigint")),
        "balance": img("balance", "decimal(38,10)").eqNullSafe(F.col("balance")),
        "tags": img("tags", "string").eqNullSafe(F.col("tags")),
        "vip": img("vip", "boolean").eqNullSafe(F.col("vip")),
        "created_at": timestamp_of(img("created_at", "bigint")).eqNullSafe(F.col("created_at")),
        "updated_at": F.try_to_timestamp(img("updated_at", "string")).eqNullSafe(F.col("updated_at")),
    }
    diffs = [F.when(~(im.has_field(m, name) & same), F.lit(name)) for name, same in pairs.items()]
    joined = snapshot.join(first_changes, "id")
    return (joined.where(F.col("op") == "u")
            .select("id", F.array_sort(F.filter(F.array(*diffs), lambda x: x.isNotNull())).alias("differing_fields"))
            .where(F.size("differing_fields") > 0))


def snapshot_handoff_check(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows whose first logged change is an update with a different before image."""
    ch = _changes(spark, folder, where=(F.col("db") == "shop") & (F.col("table") == "customer"))
    first = (ch.withColumn("id", cl.msg_key_id(F.col("msg_key"))).where(F.col("id").isNotNull())
             .groupBy("id").agg(F.min_by(F.struct("op", "before"), cl.seq_struct()).alias("_f"))
             .select("id", "_f.op", "_f.before"))
    snap = read_table(spark, folder, "snap_customer")
    return handoff_differences(snap, first)


# ------------------------------------------------------------ key-change chains

def key_moves(changes: DataFrame) -> DataFrame:
    """Updates whose before and after ``id`` differ (as JSON values), neither null."""
    b, a = im.id_json("before"), im.id_json("after")
    return (changes.where((F.col("op") == "u"))
            .select("db", "table", "file", "pos", "row", b.alias("from_id"), a.alias("to_id"),
                    im.id_text("before").alias("from_text"), im.id_text("after").alias("to_text"))
            .where(F.col("from_id").isNotNull() & F.col("to_id").isNotNull()
                   & (F.col("from_id") != "null") & (F.col("to_id") != "null")
                   & (F.col("from_id") != F.col("to_id"))))


def follow_moves(moves: DataFrame) -> DataFrame:
    """Where each moved id ends up, and after how many moves.

    A move leads to the first later move of the id it creates. That next move is
    found once, with :func:`neighbor`. Then every move takes over what its next
    one has reached, again and again: reach doubles each round, so the rounds grow
    with the logarithm of the longest chain. Each round is checkpointed.
    """
    at = ["db", "table", "from_id", *cl.LOG_ORDER]
    once = moves.groupBy(*at).agg(F.min(F.struct("to_id", "to_text", "from_text")).alias("m")).select(*at, "m.*")
    ends = F.explode(F.array(F.struct(F.col("from_id").alias("id"), F.lit(False).alias("arrives")),
                             F.struct(F.col("to_id").alias("id"), F.lit(True).alias("arrives"))))
    events = once.select("db", "table", *cl.LOG_ORDER, F.struct(*at).alias("move"), "from_text", "to_text", ends.alias("e"))
    # At one log position departures come first, so a move is never its own next one.
    linked = neighbor(events.select("*", "e.*").drop("e"), ["db", "table", "id"], [*cl.LOG_ORDER, "arrives"], log_bucket(),
                      F.col("move"), "next", direction="next", where=~F.col("arrives"))
    state = checkpointed(linked.where("arrives").select("move", "from_text", "to_text", "next", F.lit(1).alias("hops")))
    while not state.where("next IS NOT NULL").isEmpty():
        ahead = state.select(F.col("move").alias("ahead"), F.col("to_text").alias("reached"), F.col("next").alias("then"),
                             F.col("hops").alias("more"))
        state = checkpointed(state.join(ahead, F.col("next") == F.col("ahead"), "left").select(
            "move", "from_text", F.coalesce("reached", "to_text").alias("to_text"), F.col("then").alias("next"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")))
    first = F.min_by(F.struct("from_text", "to_text", "hops"), F.struct(*[F.col(f"move.{c}") for c in cl.LOG_ORDER]))
    return (state.groupBy("move.db", "move.table", "move.from_id").agg(first.alias("f"))
            .select("db", "table", F.col("f.from_text").alias("original_id"), F.col("f.to_text").alias("final_id"),
                    F.col("f.hops").cast("int").alias("hops")))


def resolve_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For every id that was moved by an update, the id it finally ends up under."""
    moves = key_moves(_changes(spark, folder, ops=("u",)))
    return follow_moves(moves)
