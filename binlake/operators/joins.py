"""Parent/detail records, their tumbling-window join and record merging.

Row images are parsed once, before any shuffle, into ``map<string, variant>``
columns that travel with the record; the merge then works on maps, so a
detail field that is present but null still hides the parent's value while an
absent one does not.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binlake.functions import images as im

WINDOW = "10 seconds"


def parent_records(records: DataFrame, db: str = "shop", table: str = "data") -> DataFrame:
    """Every record of the parent table; its join key is the image's integer ``id``."""
    return (records.where((F.col("db") == db) & (F.col("table") == table))
            .withColumn("side", F.lit(table))
            .withColumn("join_key", im.integer_field(F.col("json"), "id")))


def detail_records(records: DataFrame, db: str = "shop", table: str = "data_detail",
                   parent_field: str = "data_id") -> DataFrame:
    """Detail records whose image names a parent (an integer ``data_id``)."""
    return (records.where((F.col("db") == db) & (F.col("table") == table))
            .withColumn("side", F.lit(table))
            .withColumn("join_key", im.integer_field(F.col("json"), parent_field))
            .where(F.col("join_key").isNotNull()))


def with_window(records: DataFrame, window: str = WINDOW) -> DataFrame:
    """Tumbling processing-time window of ``arrival_ts``, aligned to the epoch."""
    return records.withColumn("window", F.window("arrival_ts", window))


def _side(records: DataFrame, prefix: str, *extra: Column) -> DataFrame:
    cols = [F.col(c).alias(f"{prefix}_{c}") for c in ("file", "pos", "row", "sub")]
    return records.select("window", "join_key", *cols, *extra, im.image_map("json").alias(f"{prefix}_image"))


def window_join(parents: DataFrame, details: DataFrame) -> DataFrame:
    """Inner equi-join of parents and details on join key within the same window.

    Every pair per key and window is produced. Inputs carry ``window`` (see
    :func:`with_window`). The join key is ``(window, join_key)``, so even a hot
    parent only meets the details of one 10-second window at a time. The
    detail's id is read before the join, so a caller that selects neither image
    shuffles none.
    """
    d = _side(details, "detail", im.integer_field(F.col("json"), "id").alias("detail_id"))
    return _side(parents, "parent").join(d, ["window", "join_key"], "inner")


def merge_images(parent_image: Column, detail_image: Column) -> Column:
    """Parent fields, then detail fields; the detail wins on shared names, even with null."""
    dkeys = F.map_keys(detail_image)
    parent_only = F.map_filter(parent_image, lambda k, v: ~F.array_contains(dkeys, k))
    return F.map_concat(parent_only, detail_image)


def merged_json(parent_image: Column, detail_image: Column) -> Column:
    return F.to_json(merge_images(parent_image, detail_image))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal columns, nulls equal to each other; the keys appear once, from ``left``."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    joined = left.join(renamed, on, how)
    return joined if how in ("left_anti", "left_semi") else joined.drop(*[f"_right_{k}" for k in keys])
