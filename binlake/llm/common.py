"""What the text operators share: tables, words, model files and row-wise Python over Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binlake.session import new_work_dir, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``.

    The driver reads the file (a few MB) and broadcasts it, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage: what was computed once is not computed again, and it outlives any executor.
    """
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(
    docs: DataFrame, keep: list[str], text: str, schema: str | T.StructType,
    make: Callable[[], Callable[[Iterable[bytes]], Iterable[Iterable[tuple]]]],
) -> DataFrame:
    """For every row, any number of output rows made from its whole text.

    ``make`` runs once in each task and returns a function from an iterator of UTF-8 texts (null: empty) to the
    tuples of ``schema`` for each; the columns ``keep`` of the input row are put before them. Texts stream through:
    no more than one Arrow batch (64 MB by default) and one block of results are held at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(*[F.col(c) for c in keep], F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("\0text"))
    made = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    out = T.StructType([*source.schema.fields[:-1], *made.fields])
    arrow = _arrow_schema(out)
    n_kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            kept = [batch.column(i) for i in range(n_kept)]
            texts = batch.column(n_kept)
            index: list[int] = []
            rows: list[tuple] = []
            for i, some in enumerate(work(x.as_py() for x in texts)):
                for row in some:
                    index.append(i)
                    rows.append(row)
                if len(rows) >= 20_000:
                    yield _batch(kept, index, rows, arrow)
                    index, rows = [], []
            if rows:
                yield _batch(kept, index, rows, arrow)

    return source.mapInArrow(run, out)


def _batch(kept: list[pa.Array], index: list[int], rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    at = pa.array(index, pa.int64())
    columns = [c.take(at) for c in kept]
    made = [pa.array(values, schema.field(len(kept) + k).type) for k, values in enumerate(zip(*rows, strict=True))]
    return pa.RecordBatch.from_arrays([*columns, *made], schema=schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
