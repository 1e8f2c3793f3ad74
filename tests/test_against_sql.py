import math

import duckdb
import pytest

from linkrank.plans import records, state_jobs

TABLES = ["crawl_records", "rank_lines", "rank_runs"]


def duck(folder, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def same_rows(got, want):
    """Equal multisets of rows, with doubles equal to a relative 1e-9.

    Rows are ordered by their non-double fields, so two sums of the same
    shares added in another order still line up and compare as close.
    """
    def key(row):
        return tuple("" if v is None else ("~" if isinstance(v, float) else v)
                     for v in row)

    def close(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    got, want = sorted(got, key=key), sorted(want, key=key)
    return len(got) == len(want) and all(
        len(g) == len(w) and all(close(a, b) for a, b in zip(g, w))
        for g, w in zip(got, want))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_repeated_records(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = [tuple(r) for r in records.repeated_crawl_records(spark, folder)
           .collect()]
    assert same_rows(got, duck(folder, records.REPEATED_RECORDS_SQL))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ordered_last_complete_snapshot(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = [tuple(r) for r in state_jobs.order_rank_state(spark, folder)
           .collect()]
    want = duck(folder, state_jobs.ORDERED_LAST_COMPLETE_SNAPSHOT_SQL)
    assert same_rows(got, want)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (state_jobs.read_rank_state, state_jobs.READ_RANK_STATE_SQL),
    (state_jobs.snapshot_inventory, state_jobs.SNAPSHOT_INVENTORY_SQL),
    (state_jobs.rank_step, state_jobs.RANK_STEP_SQL),
])
def test_state_jobs_against_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert same_rows(got, duck(folder, sql))
