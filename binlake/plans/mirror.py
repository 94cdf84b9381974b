"""A database whose schema keeps changing, followed from its first statement.

No catalog is declared: the schema changes in the feed create, alter, rename,
empty and drop the tables. Events are ordered by transaction id, since after a
failover another server writes the log and its files and positions start anew.

* :func:`schema_history` gives every version of every table's columns;
* :func:`mirror_database` keeps a replica of the whole database.

Row changes and schema changes may land in any order. So the stream stores
events as they land, and publishing works out from all of them which rows the
tables hold now. Readers see one published state or the next, never a mixture.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.functions import images as im
from binlake.functions.ddl import Table, changed_tables
from binlake.session import new_work_dir, ship_package
from binlake.sinks import versions
from binlake.sources.tables import landing_of, read_table, stream_table
from binlake.streaming.clean_feed import run_available

EVENT = ("gtid string, row int, source_ts_ms bigint, capture string, db string, table string, op string, before string, "
         "after string, ddl string, feed_offset bigint")
POSITION = ("led_from", "server", "number", "row")
PLACE = "led_from bigint, server string, number bigint, row int"
COLUMN = "name string, type string, nullable boolean, default string, id string, initial string"
VERSION = ("version string, db string, table string, rows string, gtid string, until_gtid string, "
           f"{PLACE}, until_{PLACE.replace(', ', ', until_')}")
MIRRORED = "table string, id bigint, json string"
REFUSED = f"{EVENT}, reason string"


def _arrow(fields: str) -> list[pa.Field]:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    return [pa.field(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))]


def events(feed: DataFrame) -> DataFrame:
    """Row changes and schema changes with their transaction ids; tombstones have no source and are left out."""
    return feed.where(F.col("source").isNotNull()).select(
        "source.gtid", "source.row", F.col("source.ts_ms").alias("source_ts_ms"), F.col("source.name").alias("capture"),
        "source.db", "source.table", "op", "before", "after", "ddl", "feed_offset")


def _distinct(found: DataFrame) -> DataFrame:
    """One copy of each event. Events that lack a transaction id or row can't be matched and all stay."""
    known = F.col("gtid").isNotNull() & F.col("row").isNotNull()
    rest = F.struct(*[c for c in found.columns if c not in ("gtid", "row")])
    alone = F.when(~known, F.col("feed_offset"))
    return found.groupBy("gtid", "row", alone.alias("_alone")).agg(F.min_by(rest, "feed_offset").alias("_e")).select(
        "gtid", "row", "_e.*").select(*found.columns)


def in_log_order(found: DataFrame, every: DataFrame) -> DataFrame:
    """Distinct events with their place in the log, ``led_from, server, number, row``, null where it is unknown.

    Servers follow each other by the earliest source time among ``every`` event of theirs.
    """
    server = F.substring_index("gtid", ":", 1)
    led = every.where(F.col("gtid").isNotNull()).groupBy(server.alias("server")).agg(
        F.coalesce(F.min("source_ts_ms"), F.lit(0)).alias("led_from"))
    # One row for each server that ever led the database, so the broadcast stays small whatever the feed's size.
    placed = _distinct(found).withColumn("server", server).join(F.broadcast(led), "server", "left")
    return placed.withColumn("number", F.substring_index("gtid", ":", -1).try_cast("bigint"))


def _same_columns(old: Table, new: Table) -> bool:
    return old.id == new.id and [c.declared for c in old.columns] == [c.declared for c in new.columns]


def _same_rows(old: Table, new: Table) -> bool:
    return old == new


def _replayed(same: Callable[[Table, Table], bool]) -> Callable[[pa.Table], pa.Table]:
    """A function that replays one capture's statements and returns the versions of its tables."""
    schema = pa.schema([*_arrow(VERSION), pa.field("columns", pa.list_(pa.struct(_arrow(COLUMN))))])

    def replay(statements: pa.Table) -> pa.Table:
        tables, current, found = {}, {}, []
        for e in sorted(statements.to_pylist(), key=itemgetter(*POSITION)):
            mark = f"{e['gtid']}/{e['row']}"
            for name, table in changed_tables(tables, e["ddl"], e["db"], mark).items():
                old = tables.pop(name, None)
                if table is not None:
                    tables[name] = table
                if old and table and same(old, table):
                    continue
                if old:
                    current.pop(name).update({"until_gtid": e["gtid"], **{f"until_{p}": e[p] for p in POSITION}})
                if table:
                    columns = [dict(zip(("name", "type", "nullable", "default"), c.declared), id=c.id, initial=c.initial)
                               for c in table.columns]
                    current[name] = {"version": f"{mark}/{'.'.join(filter(None, name))}", "db": name[0], "table": name[1],
                                     "rows": table.rows, "columns": columns, "gtid": e["gtid"], **{p: e[p] for p in POSITION}}
                    found.append(current[name])
        return pa.Table.from_pylist(found, schema=schema)
    return replay


def table_versions(ordered: DataFrame, same: Callable[[Table, Table], bool] = _same_columns) -> DataFrame:
    """Every version of every table, from the schema changes among ``ordered`` events.

    A version ends where ``same`` finds that the table differs, or where it is renamed or dropped. Statements depend on
    each other across tables, so those of one capture are replayed by one task; rows are never part of this.
    """
    ship_package(ordered.sparkSession)
    statements = ordered.where(F.col("ddl").isNotNull() & F.col("number").isNotNull() & F.col("row").isNotNull())
    return statements.select("capture", "gtid", "db", "ddl", *POSITION).groupBy("capture").applyInArrow(
        _replayed(same), f"{VERSION}, columns array<struct<{COLUMN.replace(' ', ':').replace(',:', ',')}>>")


def schema_history(spark: SparkSession, folder: str, db: str = "crm") -> DataFrame:
    """Every version of every table's columns, so that any archived image can be read with the schema of its time."""
    every = events(read_table(spark, folder, "crm_feed"))
    found = table_versions(in_log_order(every.where(F.col("ddl").isNotNull()), every)).where(F.col("db") == db)
    return found.select("table", "gtid", "until_gtid", F.posexplode("columns").alias("_at", "_c")).select(
        "table", "gtid", "until_gtid", (F.col("_at") + 1).alias("ordinal"), F.col("_c.name").alias("column_name"),
        F.col("_c.type").alias("column_type"), F.col("_c.nullable").alias("is_nullable"), F.col("_c.default").alias("column_default"))


# ------------------------------------------------------------------ the replica

def store_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one micro-batch of events; repeating it after a failure replaces the same folder."""
    _distinct(events(batch)).write.mode("overwrite").parquet(f"{root}/events/batch={batch_id}")


def _with_successors(found: DataFrame) -> DataFrame:
    """Versions with the table that their rows are in now, and where each of its columns comes from (``fields``).

    Rows of emptied and dropped tables are in no table: ``now`` is null.
    """
    live = found.where(F.col("until_number").isNull()).select(
        F.col("rows").alias("_rows"), F.col("table").alias("now"), F.col("columns").alias("_target"))
    then = F.map_from_entries(F.transform("columns", lambda c: F.struct(c["id"], c["name"])))
    fields = F.transform("_target", lambda c: F.struct(
        c["name"].alias("name"), F.try_element_at("_then", c["id"]).alias("field"), c["initial"].alias("initial")))
    return (found.join(live, F.col("rows") == F.col("_rows"), "left").withColumn("_then", then)
            .withColumn("fields", fields).drop("_rows", "_target", "_then"))


def mirrored_rows(ordered: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that the tables hold after all events, and the events that can't be applied with their reasons.

    ``found`` are the table versions, each with its successor. They are small beside the row changes, so Spark
    broadcasts them below its size threshold and shuffles by table above it.
    """
    v = found.select("version", "rows", "now", F.col("db").alias("_db"), F.col("table").alias("_table"),
                     F.struct(*POSITION).alias("_from"), F.col("until_number").alias("_ends"),
                     F.struct(*[F.col(f"until_{p}").alias(p) for p in POSITION]).alias("_until"))
    at = F.struct(*POSITION)
    old, new = im.integer_field("before", "id"), im.integer_field("after", "id")
    changes = ordered.where(F.col("ddl").isNull() & F.col("op").isin("c", "u", "d")).withColumn("_old", old).withColumn("_new", new)
    placed = changes.join(v, (F.col("db") == F.col("_db")) & (F.col("table") == F.col("_table")) & (at > F.col("_from"))
                          & (F.col("_ends").isNull() | (at < F.col("_until"))), "left")
    no_id = (F.col("op").isin("u", "d") & F.col("_old").isNull()) | (F.col("op").isin("c", "u") & F.col("_new").isNull())
    reason = (F.when(F.col("number").isNull() | F.col("row").isNull(), "no transaction id or row")
              .when(no_id, "no id to write or delete").when(F.col("version").isNull(), "no such table at that time"))
    placed = placed.withColumn("reason", reason)
    refused = placed.where(F.col("reason").isNotNull()).select(*[f.split()[0] for f in REFUSED.split(", ")])

    nothing = F.lit(None).cast("string")
    removed = F.when(F.col("op") != "c", F.struct(F.col("_old").alias("id"), F.lit(0).alias("step"), nothing.alias("image")))
    written = F.when(F.col("op") != "d", F.struct(F.col("_new").alias("id"), F.lit(1).alias("step"), F.col("after").alias("image")))
    steps = (placed.where(F.col("reason").isNull() & F.col("now").isNotNull())
             .select("rows", "version", at.alias("_at"), F.explode(F.array_compact(F.array(removed, written))).alias("_s")))
    last = steps.groupBy("rows", "_s.id").agg(
        F.max_by(F.struct("version", "_s.image"), F.struct("_at", "_s.step")).alias("_w")).select("id", "_w.*")
    kept = last.where(F.col("image").isNotNull()).join(found.select("version", "now", "fields"), "version")
    value = F.transform("fields", lambda f: F.struct(f["name"], F.when(f["field"].isNull(), F.try_parse_json(f["initial"]))
                                                     .otherwise(F.try_element_at("_v", f["field"]))))
    rows = kept.withColumn("_v", im.image_map("image")).select(
        F.col("now").alias("table"), "id", F.to_json(F.map_from_entries(value)).alias("json"))
    return rows, refused


def publish(spark: SparkSession, root: str, db: str) -> str:
    """Write the tables as all stored events leave them, and switch readers to them.

    The new version holds ``catalog`` (each table's columns), ``tables`` (one folder of rows for each table that exists)
    and ``refused`` (events that can't be applied, with reasons).
    """
    stored = spark.read.schema(EVENT).parquet(f"{root}/events")
    version = versions.new_version(root, "mirror")
    ordered = in_log_order(stored, stored)
    _with_successors(table_versions(in_log_order(stored.where(F.col("ddl").isNotNull()), stored), _same_rows)
                     .where(F.col("db") == db)).write.parquet(f"{version}/catalog")
    rows, refused = mirrored_rows(ordered.where(F.col("db") == db), spark.read.parquet(f"{version}/catalog"))
    rows.hint("rebalance", "table").write.partitionBy("table").parquet(f"{version}/tables")
    refused.write.parquet(f"{version}/refused")
    versions.switch(spark, root, version)
    return version


def start_mirror(spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the stream that stores what has landed since the last run; :func:`publish` follows it."""
    feed = stream_table(spark, landing, "crm_feed", max_files_per_trigger=max_files_per_trigger)
    return (feed.writeStream.foreachBatch(lambda df, n: store_batch(df, n, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def mirror(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all replica tables as published last."""
    return spark.read.schema(MIRRORED).parquet(f"{versions.current_version(spark, root)}/tables").select("table", "id", "json")


def mirror_database(spark: SparkSession, folder: str, db: str = "crm") -> DataFrame:
    """Replica of a database that follows every created, altered, renamed, emptied and dropped table."""
    root = new_work_dir(spark, "mirror")
    run_available(start_mirror(spark, landing_of(folder, "crm_feed"), f"{root}/store", f"{root}/ckpt"))
    publish(spark, f"{root}/store", db)
    return mirror(spark, f"{root}/store")
