"""Every query with reference SQL returns what that SQL returns under DuckDB.

The SQL is written independently of the Spark plans and runs over the same
Parquet tables, registered as views under their table names.
"""

from __future__ import annotations

import duckdb
import pytest

from fleetpulse.plans import batch, history, live, refresh
from fleetpulse.plans.batch_sql import BATCH_REPORT_SQL
from fleetpulse.plans.history_sql import HISTORY_SQL
from fleetpulse.plans.live_sql import TOPIC_SQL
from fleetpulse.plans.refresh_sql import REFRESH_SQL
from tests.conftest import normalized_rows

CASES = (
    [(name, batch, sql) for name, sql in BATCH_REPORT_SQL.items()]
    + [(name, history, sql) for name, sql in HISTORY_SQL.items()]
    + [(name, live, sql) for name, sql in TOPIC_SQL.items()]
    + [(name, refresh, sql) for name, sql in REFRESH_SQL.items()]
)


def _duck(folder: str):
    con = duckdb.connect()
    for table in ("delivery_orders", "order_messages", "monitor_history"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    con = _duck(sf001)
    yield con
    con.close()


@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, duck, name, module, sql):
    got = getattr(module, name)(spark, sf001)
    expected = duck.execute(sql).fetchall()
    assert got.columns == [d[0] for d in duck.description]
    assert normalized_rows(got.collect()) == normalized_rows(expected)


ODD_CASES = CASES


@pytest.mark.parametrize("name,module,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name, module, sql):
    con = _duck(odd_dir)
    try:
        expected = con.execute(sql).fetchall()
    finally:
        con.close()
    got = getattr(module, name)(spark, odd_dir)
    assert normalized_rows(got.collect()) == normalized_rows(expected)
