"""Replica state from the changelog: current rows, point-in-time rows, version
history, hourly size, typed decoding with quarantine, and the fan-out writer.

Last-change-wins is ``max_by`` over the log position per key, an aggregation
with a map-side partial step, so a row updated constantly (a third of the
feed) is reduced inside every map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binlake.functions import images as im
from binlake.functions.decode import (
    ColumnSpec, declared_fields, decode_column, decode_fields, decode_image, decode_sound_field, object_text, read_type, sound_fields,
    unfit_fields,
)
from binlake.functions.plain import is_plain
from binlake.functions.temporal import date_of, timestamp_of
from binlake.functions.types import kind_of_type
from binlake.operators import changelog as cl
from binlake.operators.ordered import checkpointed, log_bucket, neighbor, running_count
from binlake.plans import catalog as cat
from binlake.plans.sql_common import DISTINCT_CHANGES_SQL
from binlake.plans.audit import finding_array, with_declared
from binlake.sinks import keyed
from binlake.session import new_work_dir, remove_work_dir
from binlake.sources.tables import read_feed, read_table


def _changes(spark: SparkSession, folder: str, db: str | None = None, table: str | None = None,
             ops=cl.ROW_OPS) -> DataFrame:
    where = None
    if db is not None:
        where = (F.col("db") == db) & (F.col("table") == table)
    return cl.distinct_changes(cl.flatten_source(read_feed(spark, folder)), ops=ops, where=where)


def table_changelog(spark: SparkSession, folder: str, db: str, table: str) -> DataFrame:
    """Changelog records of one table's distinct changes."""
    return cl.to_changelog(_changes(spark, folder, db, table))


# -------------------------------------------------------------- current state

RECORD_COLUMNS = ("kind", "file", "pos", "row", "sub", "json")


def latest_records(records: DataFrame, key: Column, keep_deletes: bool = False,
                   columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """Last record per key in ``(file, pos, row, sub)`` order; ``-U`` ignored.

    Only ``columns`` travel through the reduction, so the scan reads no more.
    Deleted keys are dropped after the reduction unless ``keep_deletes``.
    """
    rec = records.where(F.col("kind") != cl.UPDATE_BEFORE).withColumn("_key", key).where(F.col("_key").isNotNull())
    payload = F.struct(*[F.col(c) for c in columns])
    out = (rec.groupBy("_key").agg(F.max_by(payload, cl.seq_struct("sub")).alias("_w"))
           .select(F.col("_key"), "_w.*"))
    if not keep_deletes:
        out = out.where(F.col("kind") != cl.DELETE)
    return out


def latest_by_key(spark: SparkSession, folder: str, db: str = "shop", table: str = "data_detail",
                  keep_deletes: bool = False) -> DataFrame:
    """Current state of a table from its changelog: the last change per id wins."""
    rec = table_changelog(spark, folder, db, table)
    out = latest_records(rec, im.integer_field(F.col("json"), "id"), keep_deletes)
    return out.select(F.col("_key").alias("id"), "kind", "file", "pos", "row", "json")


LATEST_BY_KEY_SQL = """
WITH ch AS (
  SELECT source.file AS file, source.pos AS pos, source."row" AS "row", msg_key,
         arg_min(op, feed_offset) AS op, arg_min(before, feed_offset) AS before, arg_min(after, feed_offset) AS after
  FROM cdc_feed WHERE op IN ('r', 'c', 'u', 'd') AND source.db = 'shop' AND source."table" = 'data_detail'
  GROUP BY ALL),
rec AS (
  SELECT file, pos, "row", 0 AS sub, CASE WHEN op = 'd' THEN '-D' ELSE '+I' END AS kind,
         CASE WHEN op = 'd' THEN before ELSE after END AS json FROM ch WHERE op <> 'u'
  UNION ALL SELECT file, pos, "row", 1, '+U', after FROM ch WHERE op = 'u'),
k AS (SELECT *, CASE WHEN json_type(json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json ->> '$.id' AS BIGINT) END AS id
      FROM rec),
w AS (SELECT id, arg_max(kind, (file, pos, "row", sub)) AS kind, arg_max(file, (file, pos, "row", sub)) AS file,
             arg_max(pos, (file, pos, "row", sub)) AS pos, arg_max("row", (file, pos, "row", sub)) AS "row",
             arg_max(json, (file, pos, "row", sub)) AS json
      FROM k WHERE id IS NOT NULL GROUP BY id)
SELECT * FROM w WHERE kind <> '-D'
"""


def _write_and_delete_events(changes: DataFrame, key_of=im.id_text) -> DataFrame:
    """Replica events: ``r``/``c``/``u`` write the after image's id, ``d`` removes
    the before image's id; events whose id is null are dropped."""
    is_delete = F.col("op") == "d"
    return (changes.withColumn("id", F.when(is_delete, key_of(F.col("before"))).otherwise(key_of(F.col("after"))))
            .where(F.col("id").isNotNull()))


def apply_events(events: DataFrame, key: list[str]) -> DataFrame:
    """Last event per key in log order; keys whose last event is a delete are dropped."""
    payload = F.struct("op", "file", "pos", "row")
    return (events.groupBy(*key).agg(F.max_by(payload, cl.seq_struct()).alias("_w"))
            .select(*key, "_w.*").where(F.col("op") != "d"))


def replica_as_of(spark: SparkSession, folder: str, as_of: str = "2024-03-07 12:00:00",
                  db: str = "shop", table: str = "data") -> DataFrame:
    """Rows of a replicated table at source time ``as_of`` (UTC), with the change that wrote each."""
    cutoff_ms = int(dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    ch = _changes(spark, folder, db, table).where(F.col("source_ts_ms") <= F.lit(cutoff_ms))
    ev = _write_and_delete_events(ch, lambda c: im.integer_field(c, "id"))
    return apply_events(ev, ["id"]).select("id", "op", "file", "pos", "row")


REPLICA_AS_OF_SQL = """
WITH ch AS (
  SELECT source.file AS file, source.pos AS pos, source."row" AS "row", msg_key,
         arg_min(op, feed_offset) AS op, arg_min(before, feed_offset) AS before, arg_min(after, feed_offset) AS after,
         arg_min(source.ts_ms, feed_offset) AS ts_ms
  FROM cdc_feed WHERE op IN ('r', 'c', 'u', 'd') AND source.db = 'shop' AND source."table" = 'data'
  GROUP BY ALL),
e AS (SELECT file, pos, "row", op,
             CASE WHEN json_type(CASE WHEN op = 'd' THEN before ELSE after END, '$.id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST((CASE WHEN op = 'd' THEN before ELSE after END) ->> '$.id' AS BIGINT) END AS id
      FROM ch WHERE ts_ms <= epoch_ms(TIMESTAMP '2024-03-07 12:00:00')),
w AS (SELECT id, arg_max(op, (file, pos, "row")) AS op, arg_max(file, (file, pos, "row")) AS file,
             arg_max(pos, (file, pos, "row")) AS pos, arg_max("row", (file, pos, "row")) AS "row"
      FROM e WHERE id IS NOT NULL GROUP BY id)
SELECT * FROM w WHERE op <> 'd'
"""


# -------------------------------------------------------------------- history

def scd2_history(spark: SparkSession, folder: str, db: str = "shop", table: str = "data") -> DataFrame:
    """Version history per id with validity in source time.

    Each write opens a version of its after image's id (closing the open one);
    a delete, or an update moving the row to another id, closes the old id's
    version. ``valid_to`` is the next event's source time for that id.
    """
    ch = _changes(spark, folder, db, table)
    before_id, after_id = im.integer_field(F.col("before"), "id"), im.integer_field(F.col("after"), "id")
    opens = ch.where(F.col("op").isin(*cl.WRITE_OPS)).select(
        after_id.alias("id"), "file", "pos", "row", "source_ts_ms", F.lit(True).alias("is_open"))
    closes = ch.where((F.col("op") == "d") | ((F.col("op") == "u") & (before_id != after_id))).select(
        before_id.alias("id"), "file", "pos", "row", "source_ts_ms", F.lit(False).alias("is_open"))
    events = checkpointed(opens.unionByName(closes).where(F.col("id").isNotNull()))
    nxt = F.struct(F.col("source_ts_ms").alias("ts"), F.col("is_open").alias("is_open"))
    events = neighbor(events, ["id"], cl.LOG_ORDER, log_bucket(), nxt, "next", direction="next", checkpoint=False)
    events = running_count(events, ["id"], cl.LOG_ORDER, log_bucket(), "version", where=F.col("is_open"),
                           checkpoint=False)
    return events.where("is_open").select(
        "id", F.col("version").cast("int").alias("version"),
        F.timestamp_millis("source_ts_ms").alias("valid_from"),
        F.timestamp_millis(F.col("next.ts")).alias("valid_to"),
        F.coalesce(~F.col("next.is_open"), F.lit(False)).alias("ended_by_delete"),
        "file", "pos", "row")


def table_size_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows per table at the end of every hour, deletes applied.

    Each id's events are first reduced per hour (a partial aggregation); a
    window over one id's hourly summaries (at most one row per hour) carries the
    latest state forward, and the per-hour changes in presence are summed and
    accumulated over a per-table grid of hours.
    """
    written = F.when(F.col("op") == "d", im.id_text("before")).otherwise(im.id_text("after"))
    ch = checkpointed(_changes(spark, folder).select(  # read three times: for the states and for the grid of hours
        "db", "table", "file", "pos", "row", "op", "source_ts_ms", written.alias("id")))
    ev = ch.where(F.col("id").isNotNull()).withColumn("hour", F.date_trunc("hour", F.timestamp_millis("source_ts_ms")))
    key = ["db", "table", "id"]
    per_hour = ev.groupBy(*key, "hour").agg(
        F.max_by(F.struct(cl.seq_struct().alias("seq"), (F.col("op") != "d").alias("present")),
                 cl.seq_struct()).alias("last"))
    w = Window.partitionBy(*key).orderBy("hour")
    running = per_hour.withColumn(
        "state", F.max_by(F.col("last"), F.col("last.seq")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    present = F.col("state.present").cast("int")
    deltas = (running.withColumn("delta", present - F.coalesce(F.lag(present).over(w), F.lit(0)))
              .groupBy("db", "table", "hour").agg(F.sum("delta").alias("delta")))
    # The feed-wide last change time is one scalar; fetch it rather than join it.
    last_ms = ch.agg(F.max("source_ts_ms")).first()[0]
    h1 = F.date_trunc("hour", F.timestamp_millis(F.lit(last_ms)))
    starts = ch.groupBy("db", "table").agg(F.date_trunc("hour", F.timestamp_millis(F.min("source_ts_ms"))).alias("h0"))
    grid = starts.select("db", "table", F.explode(F.sequence("h0", h1, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    wt = Window.partitionBy("db", "table").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(deltas, ["db", "table", "hour"], "left")
            .withColumn("live_rows", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(wt).cast("bigint"))
            .select("db", "table", "hour", "live_rows"))


# --------------------------------------------------------- typed decoding

def decoding_reasons(image: Column, unfit: Column) -> Column:
    """Why an image cannot be decoded, as ``column:reason``, given its table's ``declared`` columns.

    ``unfit`` names the fields whose value their column cannot hold; it adds reasons if all values are of the right kind.
    """
    found = F.transform(finding_array(image, F.col("declared"), reasons=("null_key", "bad_value")),
                        lambda f: F.concat_ws(":", f["column"], f["reason"]))
    beyond = F.transform(unfit, lambda name: F.concat(name, F.lit(":out_of_range")))
    return im.once(found, lambda f: F.when(F.size(f) > 0, f).otherwise(beyond))


#: Types in which values of a JSON kind are read to see whether they are of that kind.
KIND_TYPES = {"integer": T.LongType(), "number": T.DoubleType(), "boolean": T.BooleanType()}
#: Holds the whole image if one of its fields is of another kind.
MISFIT = "_misfit"


def typed_by_kind(image: Column, specs: list[ColumnSpec]) -> Column:
    """An image's declared fields, each read as the JSON kind that it should have."""
    fields = [T.StructField(s.name, KIND_TYPES.get(kind_of_type(s.column_type), T.VariantType())) for s in specs]
    schema = T.StructType([*fields, T.StructField(MISFIT, T.StringType())])
    return F.from_json(object_text(image), schema, {"columnNameOfCorruptRecord": MISFIT})


def sound_field(value: Column, spec: ColumnSpec) -> Column:
    """Whether a field of :func:`typed_by_kind` is null or plainly fits its column. Unusual values may fit where this is false."""
    kind, target = kind_of_type(spec.column_type), T._parse_datatype_string(spec.spark_type)
    if kind == "integer":
        if spec.base == "date":
            fits = date_of(value).isNotNull()
        elif spec.base == "datetime":
            fits = timestamp_of(value, 1_000_000 if spec.precision > 3 else 1000).isNotNull()
        else:
            fits = F.lit(True) if spec.base == "time" else value.try_cast(target).isNotNull()
    elif kind == "number":  # text such as "NaN" is read as a number too, but as none below a limit
        fits = F.abs(value) < (0.9 * 10.0 ** (target.precision - target.scale) if isinstance(target, T.DecimalType) else 1e38)
    elif kind == "boolean":
        fits = F.lit(True)
    else:
        fits = F.is_variant_null(value) | ((im.kind_of(value) == "STRING") if kind else F.lit(True))
        if not kind or spec.base == "timestamp" or target != T.StringType():
            fits = fits & (F.is_variant_null(value) | decode_column(value, spec).isNotNull())
    return value.isNull() | fits


def sound_image(fields: Column, specs: list[ColumnSpec]) -> Column:
    """Whether an image, parsed by :func:`typed_by_kind`, has an id and only fields that plainly fit."""
    key = next(s for s in specs if s.name == "id")
    no_key = fields.getField("id").isNull()
    if kind_of_type(key.column_type) not in KIND_TYPES:
        no_key = no_key | F.is_variant_null(fields.getField("id"))
    unsure = [F.when(~sound_field(fields.getField(s.name), s), F.lit(False)) for s in specs]
    return F.coalesce(F.when(fields.getField(MISFIT).isNotNull() | no_key, F.lit(False)), *unsure, F.lit(True))


def with_reasons(changes: DataFrame, columns: DataFrame, specs: list[cat.TableSpec] = ()) -> DataFrame:
    """Add ``reasons``: why a change cannot be applied, empty if it can.

    A change is unusable when its after image has a null or absent id, a value
    of the wrong JSON kind for its declared column or, in the tables of
    ``specs``, one that the column cannot hold.
    """
    unfit = F.array().cast("array<string>")
    for s in specs:
        unfit = F.when((F.col("db") == s.db) & (F.col("table") == s.table), unfit_fields("after", s.columns)).otherwise(unfit)
    return with_declared(changes, columns).withColumn("reasons", decoding_reasons(F.col("after"), unfit)).drop("declared")


def with_sound(changes: DataFrame, specs: list[cat.TableSpec]) -> DataFrame:
    """Add ``sound``: whether a change can plainly be applied. :func:`with_reasons` has the last word on the others.

    Nearly all changes are sound, and this takes a fraction of the time that looking for reasons does. If there is a
    message key, a sound image has the id that it names.
    """
    sound = F.lit(False)
    for s in specs:
        key = [c for c in s.columns if c.name == "id"]
        if key:
            found = sound_id(F.col("after"), s.columns)
            fits = found.isNotNull()
            if "msg_key" in changes.columns:
                same_id = found == id_as_text(typed_by_kind(F.col("msg_key"), key), key[0])
                fits = F.when(is_plain(F.col("msg_key"), F.col("after"), s.columns), F.lit(True)).otherwise(same_id)
            sound = F.when((F.col("db") == s.db) & (F.col("table") == s.table), F.coalesce(fits, F.lit(False))).otherwise(sound)
    return changes.withColumn("sound", sound)


def sound_id(image: Column, specs: list[ColumnSpec]) -> Column:
    """The id, as text, of an image that can plainly be applied; null for any other. The image is parsed once, also in a filter."""
    key = next(s for s in specs if s.name == "id")
    return im.once(typed_by_kind(image, specs), lambda fields: F.when(sound_image(fields, specs), id_as_text(fields, key)))


def id_as_text(fields: Column, key: ColumnSpec) -> Column:
    """The id in fields parsed by :func:`typed_by_kind`, as :func:`typed_id_as_text` gives it."""
    value = fields.getField("id")
    return typed_id_as_text(value if kind_of_type(key.column_type) in KIND_TYPES else decode_column(value, key), key)


def typed_id_as_text(value: Column, key: ColumnSpec) -> Column:
    """An id as text that is equal for equal ids of the replica, and for no others."""
    typed = value.cast(key.spark_type)
    return F.hex(typed) if key.spark_type == "binary" else typed.cast("string")


def validate_after_images(changes: DataFrame, columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split changes into (applicable, quarantined-with-reasons) by their after image."""
    checked = with_reasons(changes, columns)
    return checked.where(F.size("reasons") == 0).drop("reasons"), checked.where(F.size("reasons") > 0)


def decode_rows(spark: SparkSession, folder: str, db: str = "shop", table: str = "data",
                quarantine: str | None = None) -> DataFrame:
    """Typed records of one table with their kinds; undecodable records quarantined.

    A record whose image has a null or absent id, or a value of the wrong JSON
    kind or out of the range of its declared column, is written to the
    quarantine folder with its reasons and left out of the result.
    """
    specs = cat.load_catalog(spark, folder, db)
    spec = specs[(db, table)]
    rec = table_changelog(spark, folder, db, table)
    cols = read_table(spark, folder, "source_columns")
    checked = checkpointed(with_declared(rec, cols)  # read twice: for the quarantine and for the result
                           .withColumn("reasons", decoding_reasons(F.col("json"), unfit_fields("json", spec.columns)))
                           .drop("declared"))
    (checked.where(F.size("reasons") > 0)
     .select("db", "table", "msg_key", "kind", "file", "pos", "row", "sub", "json", "reasons")
     .write.mode("overwrite").parquet(quarantine or new_work_dir(spark, f"quarantine-{table}")))
    good = checked.where(F.size("reasons") == 0)
    return good.select("kind", "file", "pos", "row", "sub", decode_image(F.col("json"), spec.columns).alias("_v")) \
        .select("kind", "file", "pos", "row", "sub", "_v.*")


# ------------------------------------------------------------- replica writes

def replica_rows(changes: DataFrame, spec: cat.TableSpec) -> DataFrame:
    """The last change of every id as a typed replica row with the upsert bookkeeping columns of :mod:`binlake.sinks.keyed`.

    Writes carry the after image; a delete carries the before image's key and
    a delete marker. Only the last images are decoded in full.
    """
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    key = [c for c in spec.columns if c.name == "id"]
    keyed_images = changes.select(*decode_fields(declared_fields(image, key), key), "op", "file", "pos", "row", image.alias("image"))
    last = (keyed_images.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(F.struct("op", "file", "pos", "row", "image"), cl.seq_struct()).alias("_w")).select("_w.*"))
    return decoded_rows(last, spec)


def decoded_rows(last: DataFrame, spec: cat.TableSpec, sound: bool = False) -> DataFrame:
    """Changes (``op``, log position and ``image``) as replica rows, which sort after a snapshot's.

    Images that :func:`with_sound` has found ``sound`` are decoded in a fraction of the time.
    """
    fields, id_text = F.col("_fields"), im.id_text("image")
    if sound:
        typed = [decode_sound_field(fields, c).alias(c.name) for c in spec.columns]
        if any(c.name == "id" and read_type(c) in (T.LongType(), T.StringType()) for c in spec.columns):
            id_text = fields.getField("id").cast("string")
    else:
        typed = decode_fields(fields, spec.columns)
    seq = F.struct(F.lit(1).alias("rank"), F.col("file"), F.col("pos"), F.col("row"))
    meta = F.struct(F.col("op"), F.col("file"), F.col("pos"), F.col("row"), id_text.alias("id"))
    return last.withColumn("_fields", (sound_fields if sound else declared_fields)(F.col("image"), spec.columns)).select(
        *typed, (F.col("op") == "d").alias(keyed.DELETED), meta.alias(keyed.META), seq.alias(keyed.SEQ))


def snapshot_rows(snapshot: DataFrame, spec: cat.TableSpec) -> DataFrame:
    """A directly read table as replica rows that sort before every log change."""
    cols = []
    for c in spec.columns:
        v = F.col(c.name)
        if c.base == "bit":
            v = F.lower(v.cast("string"))
        cols.append(v.cast(c.spark_type).alias(c.name))
    seq = F.struct(F.lit(0).alias("rank"), F.lit(None).cast("string").alias("file"),
                   F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("int").alias("row"))
    meta = F.struct(F.lit("r").alias("op"), F.lit(None).cast("string").alias("file"),
                    F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("int").alias("row"),
                    F.col("id").cast("string").alias("id"))
    return snapshot.select(*cols, seq.alias(keyed.SEQ), F.lit(False).alias(keyed.DELETED), meta.alias(keyed.META))


def write_replicas(spark: SparkSession, changes: DataFrame, specs: list[cat.TableSpec], root: str, batch_id: str) -> None:
    """Upsert one batch of distinct changes into each target present in it, deletes included.

    ``changes`` is flattened and de-duplicated (one row per change). Only
    targets with rows in the batch are written.

    The batch is computed once and written to a work folder by source table, so
    each target reads its own changes only. The folder is removed at the end.
    """
    folder = new_work_dir(spark, "staged-changes")
    changes.write.partitionBy("db", "table").parquet(folder)
    changes = spark.read.schema(changes.schema).parquet(folder)
    present = {(r["db"], r["table"]) for r in changes.select("db", "table").distinct().collect()}
    for spec in specs:
        if (spec.db, spec.table) in present:
            rows = replica_rows(changes.where((F.col("db") == spec.db) & (F.col("table") == spec.table)), spec)
            keyed.write_batch(rows, root, spec.target, batch_id)
    remove_work_dir(spark, folder)


#: Doubtful changes up to this number are sent, as 8 bytes each, to every task that reads the feed; more are joined by a shuffle.
FEW_CHANGES = 1_000_000


def write_valid_replicas(spark: SparkSession, feed: DataFrame, specs: list[cat.TableSpec], root: str, batch_id: str,
                         columns: DataFrame, quarantine_root: str | None = None) -> None:
    """Upsert one batch of writes into each target present in it; those that fail validation are quarantined.

    ``feed`` is flattened, holds no deletes and may hold several copies of a change, of which the first counts.

    Images are heavy, and most are followed by a later one of the same row. So changes are not told apart one by one where
    that cannot matter: if all copies of a change are sound and have the id of its message key, the last image of the id is
    the same with and without the copies. Only changes with a copy that isn't so are collapsed and looked into. They are
    written beside the last images, so a batch can hold an id more than once; readers take its last change.
    """
    folders = []

    def staged(some: DataFrame, *by: str) -> DataFrame:
        folders.append(new_work_dir(spark, "staged-changes"))
        some.write.partitionBy(*by).parquet(folders[-1])
        return spark.read.schema(some.schema).parquet(folders[-1])

    # Changes are named by a hash of their key. One that shares it with a doubtful change is looked into as well.
    change = F.xxhash64(*cl.CHANGE_KEY).alias("change")
    unsure = staged(with_sound(feed, specs).where("not sound").select(change))
    if unsure.count() <= FEW_CHANGES:
        unsure = F.broadcast(unsure)
    doubtful = staged(with_reasons(cl.distinct_changes(feed.join(unsure, change == unsure["change"], "left_semi")), columns, specs))
    if quarantine_root:
        doubtful.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")

    last = staged(last_images(feed.join(unsure, change == unsure["change"], "left_anti")), "db", "table")
    checked = doubtful.where(F.size("reasons") == 0).select("op", "file", "pos", "row", F.col("after").alias("image"), "db", "table")
    present = {(r["db"], r["table"]) for r in last.unionByName(checked).select("db", "table").distinct().collect()}
    for spec in specs:
        if (spec.db, spec.table) in present:
            own = (F.col("db") == spec.db) & (F.col("table") == spec.table)
            rows = decoded_rows(last.where(own), spec, sound=True).unionByName(decoded_rows(checked.where(own), spec))
            keyed.write_batch(rows, root, spec.target, batch_id)
    for folder in folders:
        remove_work_dir(spark, folder)


def last_images(writes: DataFrame) -> DataFrame:
    """The last write under every message key, of copies the first: ``op``, log position and ``image``."""
    # Rows are sorted by the grouping columns. A hash in front tells nearly all keys apart without comparing text.
    order = F.struct("file", "pos", "row", -F.col("feed_offset"))
    return (writes.groupBy(F.xxhash64("msg_key").alias("_hash"), "msg_key", "db", "table")
            .agg(F.max_by(F.struct("op", "file", "pos", "row", F.col("after").alias("image")), order).alias("_w"))
            .select("_w.*", "db", "table"))


def replica_state(spark: SparkSession, root: str, specs: list[cat.TableSpec]) -> DataFrame:
    """``(target, id, op, file, pos, row)`` of every current replica row."""
    parts = []
    for spec in specs:
        if keyed.table_exists(spark, root, spec.target):
            cur = keyed.current(spark, root, spec.target, with_meta=True, columns=["id"])
            parts.append(cur.select(F.lit(spec.target).alias("target"), F.col(f"{keyed.META}.id").alias("id"),
                                    F.col(f"{keyed.META}.op").alias("op"), F.col(f"{keyed.META}.file").alias("file"),
                                    F.col(f"{keyed.META}.pos").alias("pos"), F.col(f"{keyed.META}.row").alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensure_targets(spark: SparkSession, root: str, specs: list[cat.TableSpec]) -> list[cat.TableSpec]:
    """Create missing targets (unpartitioned, typed, id required); return the ones created."""
    return [s for s in specs if keyed.create_table(spark, root, s.target, s.schema)]


def ensure_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load or create every registered replica target and describe its columns."""
    root = root or new_work_dir(spark, "replicas")
    specs = cat.registered(cat.load_catalog(spark, folder))
    ensure_targets(spark, root, specs)
    ensure_targets(spark, root, specs)  # a second run finds every target and changes nothing
    out = None
    for s in specs:
        d = keyed.describe(spark, root, s.target)
        out = d if out is None else out.unionByName(d)
    return out


def fan_out_upsert(spark: SparkSession, folder: str, root: str | None = None, database: str = "shop") -> DataFrame:
    """Write every registered table of the shared changelog into its own replica, deletes applied."""
    root = root or new_work_dir(spark, "fan_out")
    specs = cat.registered(cat.load_catalog(spark, folder, database))
    ensure_targets(spark, root, specs)
    ch = cl.distinct_changes(cl.flatten_source(read_feed(spark, folder)), where=F.col("db") == database)
    write_replicas(spark, ch.join(cat.routes(spark, specs), ["db", "table"], "left_semi"), specs, root, "full")
    return replica_state(spark, root, specs)


def orphan_details(spark: SparkSession, folder: str) -> DataFrame:
    """Current details whose parent does not currently exist."""
    details = latest_by_key(spark, folder, "shop", "data_detail").select(
        "id", im.integer_field(F.col("json"), "data_id").alias("data_id")).where(F.col("data_id").isNotNull())
    parents = latest_by_key(spark, folder, "shop", "data").select(F.col("id").alias("data_id"))
    return details.join(parents, "data_id", "left_anti").select("id", "data_id")


ORPHAN_DETAILS_SQL = """
WITH base AS (
  SELECT source."table" AS t, source.file AS file, source.pos AS pos, source."row" AS "row", msg_key,
         arg_min(op, feed_offset) AS op, arg_min(before, feed_offset) AS before, arg_min(after, feed_offset) AS after
  FROM cdc_feed WHERE op IN ('r', 'c', 'u', 'd') AND source.db = 'shop' AND source."table" IN ('data', 'data_detail')
  GROUP BY ALL),
rec AS (
  SELECT t, file, pos, "row", 0 AS sub, CASE WHEN op = 'd' THEN '-D' ELSE '+I' END AS kind,
         CASE WHEN op = 'd' THEN before ELSE after END AS json FROM base WHERE op <> 'u'
  UNION ALL SELECT t, file, pos, "row", 1, '+U', after FROM base WHERE op = 'u'),
k AS (SELECT *, CASE WHEN json_type(json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json ->> '$.id' AS BIGINT) END AS id
      FROM rec),
w AS (SELECT t, id, arg_max(kind, (file, pos, "row", sub)) AS kind, arg_max(json, (file, pos, "row", sub)) AS json
      FROM k WHERE id IS NOT NULL GROUP BY t, id),
cur AS (SELECT * FROM w WHERE kind <> '-D'),
d AS (SELECT id, CASE WHEN json_type(json, '$.data_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json ->> '$.data_id' AS BIGINT) END AS data_id
      FROM cur WHERE t = 'data_detail')
SELECT id, data_id FROM d WHERE data_id IS NOT NULL AND data_id NOT IN (SELECT id FROM cur WHERE t = 'data')
"""


SCD2_HISTORY_SQL = """
WITH ch AS (
  SELECT source.file AS file, source.pos AS pos, source."row" AS "row", msg_key,
         arg_min(op, feed_offset) AS op, arg_min(before, feed_offset) AS before, arg_min(after, feed_offset) AS after,
         arg_min(source.ts_ms, feed_offset) AS ts_ms
  FROM cdc_feed WHERE op IN ('r', 'c', 'u', 'd') AND source.db = 'shop' AND source."table" = 'data'
  GROUP BY ALL),
ids AS (SELECT *,
          CASE WHEN json_type(before, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(before ->> '$.id' AS BIGINT) END AS bid,
          CASE WHEN json_type(after, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(after ->> '$.id' AS BIGINT) END AS aid
        FROM ch),
ev AS (SELECT aid AS id, file, pos, "row", ts_ms, true AS is_open FROM ids WHERE op IN ('r', 'c', 'u')
       UNION ALL
       SELECT bid, file, pos, "row", ts_ms, false FROM ids WHERE op = 'd' OR (op = 'u' AND bid <> aid)),
o AS (SELECT *, lead(ts_ms) OVER w AS nts, lead(is_open) OVER w AS nopen,
             count(*) FILTER (WHERE is_open) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
      FROM ev WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY file, pos, "row"))
SELECT id, version::INTEGER AS version, make_timestamp(ts_ms * 1000) AS valid_from,
       make_timestamp(nts * 1000) AS valid_to, coalesce(NOT nopen, false) AS ended_by_delete, file, pos, "row"
FROM o WHERE is_open
"""

TABLE_SIZE_TIMELINE_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL}),
ev AS (SELECT db, "table", CASE WHEN op = 'd' THEN before ->> '$.id' ELSE after ->> '$.id' END AS id,
              file, pos, "row", ts_ms, op <> 'd' AS present FROM ch),
hrs AS (SELECT db, "table",
               unnest(generate_series(date_trunc('hour', make_timestamp(min(ts_ms) * 1000)),
                                      (SELECT date_trunc('hour', make_timestamp(max(ts_ms) * 1000)) FROM ch),
                                      INTERVAL 1 HOUR)) AS hour
        FROM ch GROUP BY db, "table"),
st AS (SELECT h.db, h."table", h.hour, e.id, arg_max(e.present, (e.file, e.pos, e."row")) AS present
       FROM hrs h JOIN ev e ON e.db = h.db AND e."table" = h."table"
        AND make_timestamp(e.ts_ms * 1000) < h.hour + INTERVAL 1 HOUR
       WHERE e.id IS NOT NULL GROUP BY ALL)
SELECT db, "table", hour, count(*) FILTER (WHERE present) AS live_rows FROM st GROUP BY ALL
"""

FAN_OUT_UPSERT_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL}),
ev AS (SELECT db, "table", CASE WHEN op = 'd' THEN before ->> '$.id' ELSE after ->> '$.id' END AS id,
              op, file, pos, "row" FROM ch WHERE db = 'shop'),
w AS (SELECT db, "table", id, arg_max(op, (file, pos, "row")) AS op, arg_max(file, (file, pos, "row")) AS file,
             arg_max(pos, (file, pos, "row")) AS pos, arg_max("row", (file, pos, "row")) AS "row"
      FROM ev WHERE id IS NOT NULL GROUP BY ALL)
SELECT s.target, w.id, w.op, w.file, w.pos, w."row"
FROM w JOIN source_tables s ON s.db = w.db AND s.table_name = w."table" AND s.registered
WHERE w.op <> 'd'
"""
