"""The parent/detail wide table: record splitting, key extraction, the
10-second window join, record merging, projection to the target, upserts into
an existing target, the streaming job and a batch rebuild from current state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binlake.functions import images as im
from binlake.operators import changelog as cl
from binlake.operators import joins as jn
from binlake.plans.replicas import RECORD_COLUMNS, latest_records
from binlake.session import new_work_dir
from binlake.sinks import keyed
from binlake.sources.tables import landing_of, read_feed
from binlake.plans.sql_common import DISTINCT_CHANGES_SQL
from binlake.streaming.clean_feed import read_clean_stream, read_corrections_stream, read_hours, run_available, start_clean_stream

TARGET = "dwd_contract_bill_mapping_data"

#: Columns of the wide table: the detail's id, its parent, the parent's
#: customer and the detail's status and amount.
TARGET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("data_id", T.LongType()),
    T.StructField("cust", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(20, 4)),
])

PARENT = ("shop", "data")
DETAIL = ("shop", "data_detail")


def _records(spark: SparkSession, folder: str, ops=cl.ROW_OPS) -> DataFrame:
    where = F.col("db") == "shop"
    where = where & F.col("table").isin(PARENT[1], DETAIL[1])
    return cl.to_changelog(cl.distinct_changes(cl.flatten_source(read_feed(spark, folder)), ops=ops, where=where))


# ------------------------------------------------------------ split and keys

def split_parent_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Parent records and detail records that name a parent, tagged by side."""
    rec = _records(spark, folder)
    parents = jn.parent_records(rec, *PARENT)
    details = jn.detail_records(rec, *DETAIL)
    cols = ["side", "msg_key", "kind", "file", "pos", "row", "sub", "join_key"]
    return parents.select(*cols).unionByName(details.select(*cols))


def extract_json_key(spark: SparkSession, folder: str, field: str = "data_id") -> DataFrame:
    """One top-level integer field of each detail after image, as a typed key."""
    where = (F.col("db") == DETAIL[0]) & (F.col("table") == DETAIL[1])
    ch = cl.distinct_changes(cl.flatten_source(read_feed(spark, folder)), ops=cl.WRITE_OPS, where=where)
    return ch.select("msg_key", "file", "pos", "row", im.integer_field(F.col("after"), field).alias(field))


EXTRACT_JSON_KEY_SQL = """
SELECT msg_key, source.file AS file, source.pos AS pos, source."row" AS "row",
       CASE WHEN json_type(arg_min(after, feed_offset), '$.data_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(arg_min(after, feed_offset) ->> '$.data_id' AS BIGINT) END AS data_id
FROM cdc_feed
WHERE op IN ('r', 'c', 'u') AND source.db = 'shop' AND source."table" = 'data_detail'
GROUP BY msg_key, source.file, source.pos, source."row"
"""


# ------------------------------------------------------------------- window join

def window_pairs(rec: DataFrame, window: str = jn.WINDOW) -> DataFrame:
    parents = jn.with_window(jn.parent_records(rec, *PARENT), window)
    details = jn.with_window(jn.detail_records(rec, *DETAIL), window)
    return jn.window_join(parents, details)


PAIR_COLUMNS = ["join_key", "parent_file", "parent_pos", "parent_row", "parent_sub", "detail_id",
                "detail_file", "detail_pos", "detail_row", "detail_sub"]


def tumbling_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every parent/detail pair with equal key arriving in the same 10-second window."""
    pairs = window_pairs(_records(spark, folder, ops=cl.WRITE_OPS))
    return pairs.select(F.col("window.start").alias("window_start"), "join_key", "parent_file", "parent_pos",
                        "parent_row", "parent_sub", "detail_id", "detail_file", "detail_pos", "detail_row", "detail_sub")


TUMBLING_WINDOW_JOIN_SQL = """
WITH ch AS (
  SELECT source.file AS file, source.pos AS pos, source."row" AS "row", source."table" AS t, msg_key,
         min(arrival_ts)::TIMESTAMP AS arrival_ts, arg_min(op, feed_offset) AS op,
         arg_min(before, feed_offset) AS before, arg_min(after, feed_offset) AS after
  FROM cdc_feed WHERE op IN ('r', 'c', 'u') AND source.db = 'shop' AND source."table" IN ('data', 'data_detail')
  GROUP BY ALL),
rec AS (
  SELECT t, file, pos, "row", 0 AS sub, arrival_ts, after AS json FROM ch WHERE op IN ('r', 'c')
  UNION ALL SELECT t, file, pos, "row", 0, arrival_ts, before FROM ch WHERE op = 'u'
  UNION ALL SELECT t, file, pos, "row", 1, arrival_ts, after FROM ch WHERE op = 'u'),
k AS (SELECT *, make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS w,
        CASE WHEN json_type(json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json ->> '$.id' AS BIGINT) END AS id,
        CASE WHEN json_type(json, '$.data_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json ->> '$.data_id' AS BIGINT) END AS data_id
      FROM rec)
SELECT p.w AS window_start, p.id AS join_key, p.file AS parent_file, p.pos AS parent_pos, p."row" AS parent_row,
       p.sub AS parent_sub, d.id AS detail_id, d.file AS detail_file, d.pos AS detail_pos, d."row" AS detail_row,
       d.sub AS detail_sub
FROM k p JOIN k d ON p.t = 'data' AND d.t = 'data_detail' AND p.w = d.w AND p.id = d.data_id
"""


def merge_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each window pair merged into one flat JSON record in which the detail's fields win."""
    pairs = window_pairs(_records(spark, folder, ops=cl.WRITE_OPS))
    return pairs.select(*PAIR_COLUMNS, jn.merged_json(F.col("parent_image"), F.col("detail_image")).alias("merged"))


# ---------------------------------------------------------- target projection

def _typed(value: Column, dtype: T.DataType) -> Column:
    return F.try_variant_get(value, "$", dtype.simpleString())


def project_image(image_map: Column, schema: T.StructType) -> Column:
    """Target columns from a parsed image; absent fields become null."""
    return F.struct(*[_typed(im.field(image_map, f.name), f.dataType).alias(f.name) for f in schema.fields])


def _numeric_or_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value) | im.is_number(value)


def project_records(rec: DataFrame, schema: T.StructType = TARGET_SCHEMA) -> DataFrame:
    """Records as target rows with kind ``+I``; null ids and non-numeric amounts left out."""
    m = im.image_map("json")
    idv = im.field(m, "id")
    return (rec.where(im.is_integer(idv) & _numeric_or_null(im.field(m, "amount")))
            .select("file", "pos", "row", "sub", F.lit(cl.INSERT).alias("kind"), project_image(m, schema).alias("_t"))
            .select("file", "pos", "row", "sub", "kind", "_t.*"))


def project_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Detail records projected onto the wide table's columns, every row an insert."""
    rec = _records(spark, folder).where(F.col("table") == DETAIL[1])
    return project_records(rec)


def upsert_existing(rows: DataFrame, root: str, target: str, batch_id: str = "full") -> None:
    """Upsert rows by id into a target that must exist; its schema comes from the target.

    Every row is an insert: per id the row last in ``(file, pos, row, sub)``
    order wins. Raises ``FileNotFoundError`` before writing if the target is absent.
    """
    spark = rows.sparkSession
    schema = keyed.table_schema(spark, root, target)
    cols = [f.name for f in schema.fields]
    out = rows.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in cols],
                      cl.seq_struct("sub").alias(keyed.SEQ), F.lit(False).alias(keyed.DELETED),
                      F.struct(F.lit("+I").alias("op"), F.col("file"), F.col("pos"), F.col("row"),
                               F.col("id").cast("string").alias("id")).alias(keyed.META))
    keyed.upsert_batch(out, root, target, ["id"], batch_id, cols)


def create_wide_target(spark: SparkSession, root: str, target: str = TARGET,
                       schema: T.StructType = TARGET_SCHEMA) -> None:
    """Create the wide table (it is owned by the warehouse, not by the jobs that fill it)."""
    keyed.create_table(spark, root, target, schema)


def upsert_existing_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Projected detail rows upserted by id into an existing target.

    Under a given ``root`` the target must exist; without one the job works on a new, empty target of its own.
    """
    if root is None:
        root = new_work_dir(spark, "dwd")
        create_wide_target(spark, root, TARGET)
    upsert_existing(project_to_target(spark, folder), root, TARGET)
    return keyed.current(spark, root, TARGET).select("id", "data_id", "cust", "status", "amount")


# --------------------------------------------------------------- derived job

def contract_status_rows(changelog: DataFrame) -> DataFrame:
    """Example user logic: the parent contracts' status, amount and currency."""
    m = im.image_map("json")
    return (changelog.where((F.col("table") == PARENT[1]) & (F.col("kind") != cl.UPDATE_BEFORE)
                            & im.is_integer(im.field(m, "id")))
            .select("file", "pos", "row", "sub",
                    F.try_variant_get(im.field(m, "id"), "$", "bigint").alias("id"),
                    F.try_variant_get(im.field(m, "status"), "$", "string").alias("status"),
                    F.try_variant_get(im.field(m, "amount"), "$", "decimal(18,2)").alias("amount"),
                    F.try_variant_get(im.field(m, "currency"), "$", "string").alias("currency")))


CONTRACT_STATUS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False), T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("currency", T.StringType()),
])


def derived_table_job(spark: SparkSession, folder: str, logic: Callable[[DataFrame], DataFrame] = contract_status_rows,
                      target: str = "dwd_contract_status", schema: T.StructType = CONTRACT_STATUS_SCHEMA,
                      root: str | None = None) -> DataFrame:
    """Run user logic (``DataFrame -> DataFrame``) over the shared changelog and
    upsert its rows by id into a derived target; returns the target's rows.

    Under a given ``root`` the target must exist; without one the job works on a new target of its own."""
    if root is None:
        root = new_work_dir(spark, "derived")
        keyed.create_table(spark, root, target, schema)
    rows = _records(spark, folder).transform(logic)
    upsert_existing(rows, root, target)
    return keyed.current(spark, root, target)


# -------------------------------------------------------- rebuild from replicas

def current_wide_rows(parents: DataFrame, details: DataFrame) -> DataFrame:
    """Join current details to their current parents and merge (detail wins).

    The rows carry the upsert's bookkeeping columns, ordered as the streaming job's pairs are.
    """
    log = ("file", "pos", "row")
    p = parents.select(F.col("_key").alias("join_key"), im.image_map("json").alias("parent_image"),
                       *[F.col(c).alias(f"parent_{c}") for c in log])
    d = details.select(F.col("_key").alias("detail_key"), im.image_map("json").alias("detail_image"),
                       F.window("arrival_ts", jn.WINDOW).start.alias("w"), *[F.col(c).alias(f"detail_{c}") for c in log], im.integer_field(F.col("json"), "data_id").alias("join_key")).where(F.col("join_key").isNotNull())
    merged = d.join(p, "join_key").select(
        jn.merge_images(F.col("parent_image"), F.col("detail_image")).alias("m"),
        F.struct("w", *[f"detail_{c}" for c in log], *[f"parent_{c}" for c in log]).alias(keyed.SEQ),
        F.struct(F.lit("+I").alias("op"), *[F.col(f"detail_{c}").alias(c) for c in log], F.col("detail_key").cast("string").alias("id")).alias(keyed.META))
    amount = im.field(F.col("m"), "amount")
    out = project_image(F.col("m"), TARGET_SCHEMA)
    return merged.select(out.alias("_t"), F.when(im.is_number(amount), _typed(amount, T.DecimalType(20, 4))).alias("_a"), keyed.SEQ, keyed.META) \
        .select("_t.id", "_t.data_id", "_t.cust", "_t.status", F.col("_a").alias("amount"), keyed.SEQ, F.lit(False).alias(keyed.DELETED), keyed.META)


def rebuild_wide_table_from_replicas(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Batch rebuild of the wide table from current parent and detail states; returns the table's rows.

    The rebuilt rows replace the table that the streaming job keeps under ``root``, in one step for its readers. Each row
    ranks by the window in which its detail arrived, so the stream goes on where the rebuild ends.
    """
    if root is None:
        root = new_work_dir(spark, "dwd_rebuild")
        create_wide_target(spark, root, TARGET)
    rec = _records(spark, folder)
    key = im.integer_field(F.col("json"), "id")
    columns = (*RECORD_COLUMNS, "arrival_ts")
    parents = latest_records(rec.where(F.col("table") == PARENT[1]), key, columns=columns)
    details = latest_records(rec.where(F.col("table") == DETAIL[1]), key, columns=columns)
    keyed.rewrite(spark, root, TARGET, current_wide_rows(parents, details), ["id"], "rebuilt")
    return keyed.current(spark, root, TARGET)


REBUILD_WIDE_TABLE_FROM_REPLICAS_SQL = """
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
d AS (SELECT id, json, CASE WHEN json_type(json, '$.data_id') IN ('BIGINT', 'UBIGINT')
                            THEN TRY_CAST(json ->> '$.data_id' AS BIGINT) END AS data_id
      FROM cur WHERE t = 'data_detail')
SELECT d.id, d.data_id, TRY_CAST(p.json ->> '$.cust' AS BIGINT) AS cust,
       CASE WHEN json_exists(d.json, '$.status') THEN d.json ->> '$.status' ELSE p.json ->> '$.status' END AS status,
       CASE WHEN json_type(d.json, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(d.json ->> '$.amount' AS DECIMAL(20, 4)) END AS amount
FROM d JOIN cur p ON p.t = 'data' AND p.id = d.data_id
WHERE d.data_id IS NOT NULL
"""


# ------------------------------------------------------------- streaming job

def write_pairs(pairs: DataFrame, hours: list[int], root: str, target: str = TARGET) -> None:
    """Merge the window pairs of whole arrival hours and upsert them by detail id.

    They replace what was written for these hours before, so a pair that a corrected arrival time has split disappears.

    The target must already exist; its schema is read from it. Pairs whose
    detail amount is not a number are skipped. Among pairs for one id the last
    in (window start, detail position, parent position) order wins, across
    hours as well, because that order is the upsert's sequence.
    """
    spark = pairs.sparkSession
    schema = keyed.table_schema(spark, root, target)
    m = jn.merge_images(F.col("parent_image"), F.col("detail_image"))
    seq = F.struct(F.col("window.start").alias("w"), "detail_file", "detail_pos", "detail_row",
                   "parent_file", "parent_pos", "parent_row")
    damount = im.field(F.col("detail_image"), "amount")
    rows = (pairs.where(_numeric_or_null(damount))
            .select(project_image(m, schema).alias("_t"), seq.alias(keyed.SEQ))
            .select("_t.*", keyed.SEQ).where(F.col("id").isNotNull())
            .withColumn("batch", F.format_string("h%010d", F.floor(F.unix_seconds(f"{keyed.SEQ}.w") / 3600)))
            .withColumn(keyed.DELETED, F.lit(False))
            .withColumn(keyed.META, F.struct(F.lit("+I").alias("op"), F.col(f"{keyed.SEQ}.detail_file").alias("file"),
                                             F.col(f"{keyed.SEQ}.detail_pos").alias("pos"),
                                             F.col(f"{keyed.SEQ}.detail_row").alias("row"),
                                             F.col("id").cast("string").alias("id"))))
    keyed.replace_batches(rows, root, target, ["id"], [f"h{h:010d}" for h in hours], schema.names)


def start_wide_table_stream(spark: SparkSession, clean_root: str, root: str, checkpoint: str,
                            target: str = TARGET, window: str = jn.WINDOW, available_now: bool = True):
    """Stage 2: the window join, redone for every arrival hour that received changes.

    Changes may land long after they arrived, so no window is ever closed. Each micro-batch joins what the clean table
    holds of the hours it touches, among them those that a corrected arrival time left, and replaces their pairs.
    Deletes are skipped and updates take part with their after image only. The target must exist.
    """
    keyed.table_schema(spark, root, target)
    wanted = (F.concat_ws(".", "db", "table").isin(".".join(PARENT), ".".join(DETAIL))) & F.col("op").isin(*cl.WRITE_OPS)

    def join_hours(batch: DataFrame, batch_id: int) -> None:
        hours = [r[0] for r in batch.distinct().collect()]  # a row for each hour
        if not hours:
            return
        near = read_hours(spark, clean_root, hours, wanted).select(
            "*", F.lit(cl.INSERT).alias("kind"), F.lit(0).alias("sub"), F.col("after").alias("json"))
        write_pairs(jn.window_join(jn.with_window(jn.parent_records(near, *PARENT), window),
                                   jn.with_window(jn.detail_records(near, *DETAIL), window)), hours, root, target)

    touched = read_clean_stream(spark, clean_root, where=wanted).select("arrival_hour").union(
        read_corrections_stream(spark, clean_root, wanted).select("arrival_hour"))
    writer = (touched.writeStream.foreachBatch(join_hours)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def run_wide_table(spark: SparkSession, landing: str, root: str, work: str, glob: str | None = None,
                   target: str = TARGET) -> DataFrame:
    """Run both stages over what has landed so far (``availableNow``) and return the target.

    ``work`` holds the clean table and both checkpoints; running again with
    the same ``work`` resumes where the previous run stopped.
    """
    run_available(start_clean_stream(spark, landing, f"{work}/clean", f"{work}/ckpt-clean", glob=glob,
                                     database="shop"))
    run_available(start_wide_table_stream(spark, f"{work}/clean", root, f"{work}/ckpt-wide", target))
    return keyed.current(spark, root, target).select("id", "data_id", "cust", "status", "amount")


MAINTAIN_WIDE_TABLE_SQL = """
WITH ch AS (
  SELECT source.file AS file, source.pos AS pos, source."row" AS "row", source."table" AS t, msg_key,
         min(arrival_ts)::TIMESTAMP AS arrival_ts, arg_min(after, feed_offset) AS json
  FROM cdc_feed WHERE op IN ('r', 'c', 'u') AND source.db = 'shop' AND source."table" IN ('data', 'data_detail')
  GROUP BY ALL),
k AS (SELECT *, make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS w,
        CASE WHEN json_type(json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json ->> '$.id' AS BIGINT) END AS id,
        CASE WHEN json_type(json, '$.data_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json ->> '$.data_id' AS BIGINT) END AS data_id
      FROM ch),
pairs AS (
  SELECT p.w, d.file AS df, d.pos AS dp, d."row" AS dr, p.file AS pf, p.pos AS pp, p."row" AS pr,
         CASE WHEN json_exists(d.json, '$.id') THEN TRY_CAST(d.json ->> '$.id' AS BIGINT) ELSE p.id END AS id,
         d.data_id,
         CASE WHEN json_exists(d.json, '$.cust') THEN TRY_CAST(d.json ->> '$.cust' AS BIGINT)
              ELSE TRY_CAST(p.json ->> '$.cust' AS BIGINT) END AS cust,
         CASE WHEN json_exists(d.json, '$.status') THEN d.json ->> '$.status' ELSE p.json ->> '$.status' END AS status,
         CASE WHEN json_exists(d.json, '$.amount') THEN TRY_CAST(d.json ->> '$.amount' AS DECIMAL(20, 4))
              ELSE TRY_CAST(p.json ->> '$.amount' AS DECIMAL(20, 4)) END AS amount
  FROM k p JOIN k d ON p.t = 'data' AND d.t = 'data_detail' AND p.w = d.w AND p.id = d.data_id
  WHERE coalesce(json_type(d.json, '$.amount'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
SELECT id, arg_max(data_id, (w, df, dp, dr, pf, pp, pr)) AS data_id, arg_max(cust, (w, df, dp, dr, pf, pp, pr)) AS cust,
       arg_max(status, (w, df, dp, dr, pf, pp, pr)) AS status, arg_max(amount, (w, df, dp, dr, pf, pp, pr)) AS amount
FROM pairs WHERE id IS NOT NULL GROUP BY id
"""


def maintain_wide_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The wide-table job over the folder's landed feed, read as a stream."""
    work = new_work_dir(spark, "wide")
    if root is None:
        root = f"{work}/warehouse"
        create_wide_target(spark, root, TARGET)
    return run_wide_table(spark, landing_of(folder, "cdc_feed"), root, work)


SPLIT_PARENT_DETAIL_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL}),
rec AS (
  SELECT "table" AS t, msg_key, file, pos, "row", r.kind, r.sub, r.json
  FROM ch, LATERAL (SELECT unnest(CASE
         WHEN op IN ('r', 'c') THEN [{{'kind': '+I', 'sub': 0, 'json': after}}]
         WHEN op = 'd' THEN [{{'kind': '-D', 'sub': 0, 'json': before}}]
         ELSE [{{'kind': '-U', 'sub': 0, 'json': before}}, {{'kind': '+U', 'sub': 1, 'json': after}}] END) AS r) x(r)
  WHERE db = 'shop' AND "table" IN ('data', 'data_detail'))
SELECT 'data' AS side, msg_key, kind, file, pos, "row", sub,
       CASE WHEN json_type(json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json ->> '$.id' AS BIGINT) END AS join_key
FROM rec WHERE t = 'data'
UNION ALL
SELECT 'data_detail', msg_key, kind, file, pos, "row", sub, TRY_CAST(json ->> '$.data_id' AS BIGINT)
FROM rec WHERE t = 'data_detail' AND json_type(json, '$.data_id') IN ('BIGINT', 'UBIGINT')
"""

PROJECT_TO_TARGET_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL}),
rec AS (
  SELECT file, pos, "row", r.sub, r.json
  FROM ch, LATERAL (SELECT unnest(CASE
         WHEN op IN ('r', 'c') THEN [{{'sub': 0, 'json': after}}]
         WHEN op = 'd' THEN [{{'sub': 0, 'json': before}}]
         ELSE [{{'sub': 0, 'json': before}}, {{'sub': 1, 'json': after}}] END) AS r) x(r)
  WHERE db = 'shop' AND "table" = 'data_detail')
SELECT file, pos, "row", sub, '+I' AS kind, TRY_CAST(json ->> '$.id' AS BIGINT) AS id,
       TRY_CAST(json ->> '$.data_id' AS BIGINT) AS data_id, TRY_CAST(json ->> '$.cust' AS BIGINT) AS cust,
       json ->> '$.status' AS status, TRY_CAST(json ->> '$.amount' AS DECIMAL(20, 4)) AS amount
FROM rec
WHERE json_type(json, '$.id') IN ('BIGINT', 'UBIGINT')
  AND coalesce(json_type(json, '$.amount'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
"""

UPSERT_EXISTING_TABLE_SQL = f"""
WITH p AS ({PROJECT_TO_TARGET_SQL})
SELECT id, arg_max(data_id, (file, pos, "row", sub)) AS data_id, arg_max(cust, (file, pos, "row", sub)) AS cust,
       arg_max(status, (file, pos, "row", sub)) AS status, arg_max(amount, (file, pos, "row", sub)) AS amount
FROM p GROUP BY id
"""
