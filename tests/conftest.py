import os

import duckdb
import pytest

from binlake.session import build_session

DATA = os.environ["TEST_DATA_DIR"]
TABLES = ("cdc_feed", "pay_feed", "kv_lines", "snap_customer", "source_tables", "source_columns")


def folder(name: str) -> str:
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("binlake-tests", master="local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(folder_path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder_path}/{t}.parquet')")
    return con
