"""Property: the keyed target equals a plain replay of the changelog, whatever
the batching, the row order inside batches and any replayed batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binlake.sinks import keyed

SCHEMA = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("v", T.StringType())])

change = st.tuples(st.integers(0, 6), st.booleans(), st.text("abc", max_size=3))


def replay(changes):
    state = {}
    for seq, (key, deleted, value) in enumerate(changes):
        if deleted:
            state.pop(key, None)
        else:
            state[key] = value
    return state


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=st.lists(change, min_size=1, max_size=25), cuts=st.lists(st.integers(0, 25), max_size=3),
       replays=st.lists(st.integers(0, 3), max_size=2), seed=st.integers(0, 1000))
def test_keyed_target_equals_replay(spark, tmp_path_factory, changes, cuts, replays, seed):
    root = str(tmp_path_factory.mktemp("keyed"))
    keyed.create_table(spark, root, "t", SCHEMA)
    rows = [(k, None if d else v, seq, d) for seq, (k, d, v) in enumerate(changes)]
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
    import random
    rnd = random.Random(seed)

    def write(i, batch):
        batch = batch[:]
        rnd.shuffle(batch)
        df = spark.createDataFrame(batch, "id long, v string, seq long, deleted boolean")
        df = df.select("id", "v", F.struct("seq").alias(keyed.SEQ), F.col("deleted").alias(keyed.DELETED),
                       F.struct(F.lit("c").alias("op"), F.lit(None).cast("string").alias("file"),
                                F.col("seq").alias("pos"), F.lit(0).alias("row"),
                                F.col("id").cast("string").alias("id")).alias(keyed.META))
        keyed.upsert_batch(df, root, "t", ["id"], str(i), ["id", "v"])

    for i, batch in enumerate(batches):
        write(f"s{i}", batch)
    for r in replays:
        if r < len(batches):
            write(f"s{r}", batches[r])      # the same micro-batch run again
            write(f"late{r}", batches[r])   # the same changes delivered again in a later batch
    got = {row.id: row.v for row in keyed.current(spark, root, "t").collect()}
    assert got == replay(changes)
