import os

import duckdb
import pytest

from larder.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "larder-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")


TABLES = ("order_header", "order_details", "product", "returned_item", "inventory_levels", "retailer",
          "warehouse", "product_name_lookup", "country", "order_method", "return_reason", "landing_lines")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
