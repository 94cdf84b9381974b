"""Bill lines per contract and status, kept current from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binlake.functions import images as im
from binlake.operators import changelog as cl
from binlake.plans.replicas import LATEST_BY_KEY_SQL
from binlake.session import new_work_dir
from binlake.sinks import keyed
from binlake.sources.tables import landing_of, stream_feed
from binlake.streaming.clean_feed import run_available

LINES = "contract_lines"
LINE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("data_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 4))])


def line_rows(changes: DataFrame) -> DataFrame:
    """Distinct bill-line changes as rows of the keyed line table; deletes become markers."""
    rec = cl.to_changelog(changes).where(F.col("kind") != cl.UPDATE_BEFORE)
    amount = im.field(im.image_map("json"), "amount")
    exact = F.when(im.is_number(amount), F.try_variant_get(amount, "$", "decimal(38,4)"))
    return rec.select(
        im.integer_field("json", "id").alias("id"), im.integer_field("json", "data_id").alias("data_id"),
        F.get_json_object("json", "$.status").alias("status"),
        F.coalesce(exact, F.lit(0).cast("decimal(38,4)")).alias("amount"),
        # Of copies that land in different micro-batches the first one counts.
        F.struct("file", "pos", "row", "sub", (-F.col("feed_offset")).alias("copy")).alias(keyed.SEQ),
        (F.col("kind") == cl.DELETE).alias(keyed.DELETED),
        F.struct(F.col("op"), F.col("file"), F.col("pos"), F.col("row"), im.id_text("json").alias("id")).alias(keyed.META),
    ).where(F.col("id").isNotNull())


def start_contract_lines(spark: SparkSession, landing: str, root: str, checkpoint: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None):
    """Stream the feed into the line table: each line's present contract, status and amount.

    A line that changes is replaced by id, so it leaves its old group by
    itself. Replayed and repeated changes write what is already there.
    """
    keyed.create_table(spark, root, LINES, LINE_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = line_rows(cl.distinct_changes(cl.flatten_source(batch)))
        keyed.upsert_batch(rows, root, LINES, ["id"], f"s{batch_id:012d}", LINE_SCHEMA.names)

    feed = stream_feed(spark, landing, glob, max_files_per_trigger).where(
        (F.col("source.db") == "shop") & (F.col("source.table") == "data_detail") & F.col("op").isin(*cl.ROW_OPS))
    return feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Number and amount of the current lines per contract and status."""
    lines = keyed.current(spark, root, LINES).where(F.col("data_id").isNotNull())
    return lines.groupBy("data_id", "status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(38,4)").alias("amount"))


def contract_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per contract and status after the stream has applied all that has landed."""
    work = new_work_dir(spark, "contract-totals")
    run_available(start_contract_lines(spark, landing_of(folder, "cdc_feed"), f"{work}/warehouse", f"{work}/ckpt"))
    return totals(spark, f"{work}/warehouse")


CONTRACT_TOTALS_SQL = f"""
WITH l AS ({LATEST_BY_KEY_SQL})
SELECT TRY_CAST(json ->> '$.data_id' AS BIGINT) AS data_id, json ->> '$.status' AS status, count(*) AS lines,
       sum(CASE WHEN json_type(json, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json ->> '$.amount' AS DECIMAL(28, 4)) ELSE 0 END)::DECIMAL(38, 4) AS amount
FROM l WHERE json_type(json, '$.data_id') IN ('BIGINT', 'UBIGINT') GROUP BY 1, 2
"""
