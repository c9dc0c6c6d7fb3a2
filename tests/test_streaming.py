"""Streams and merges: any split of the rows, restarts and late rows give the batch answer."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pyspark.errors import StreamingQueryException

from urbanlens.plans import elasticity_sql as E
from urbanlens.plans import market_sql as Q
from urbanlens.sources.tables import AUCTION_RESULTS
from urbanlens.streaming import auction_stream as AS
from urbanlens.streaming import incremental as I
from urbanlens.streaming import market_stream as MS


def _split(src_dir: str, table: str, out_dir: str, parts: list[str]) -> list[str]:
    """Write one parquet file per WHERE clause; returns the file paths in order."""
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    paths = []
    for i, where in enumerate(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM read_parquet('{src_dir}/{table}.parquet') WHERE {where}) "
                    f"TO '{path}' (FORMAT PARQUET)")
        paths.append(path)
    return paths


def _stage(files: list[str], dest: str) -> None:
    """Move prepared files into a watched folder, as a publisher would."""
    os.makedirs(dest, exist_ok=True)
    for f in files:
        os.rename(f, os.path.join(dest, os.path.basename(f)))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_participation_restart_and_late_records(spark, duck, compare, mid_dir, scratch):
    # Resales arrive by year; agent records arrive in three files, the last
    # one holding records of every old month (late arrivals).
    resale_parts = _split(mid_dir, "resale_flats", f"{scratch}/prep_r",
                          ["month < '2018'", "month >= '2018' AND month < '2021'", "month >= '2021'"])
    agent_parts = _split(mid_dir, "agent_records", f"{scratch}/prep_a",
                         ["hash(salesperson_name, transaction_date) % 3 = 0",
                          "hash(salesperson_name, transaction_date) % 3 = 1",
                          "hash(salesperson_name, transaction_date) % 3 = 2"])
    r_dir, a_dir, state = f"{scratch}/resale", f"{scratch}/agents", f"{scratch}/state"
    _stage(resale_parts[:2], r_dir)
    _stage(agent_parts[:1], a_dir)
    MS.run_participation(spark, r_dir, a_dir, state, max_files=1)
    _stage(resale_parts[2:], r_dir)
    _stage(agent_parts[1:], a_dir)
    out = MS.run_participation(spark, r_dir, a_dir, state, max_files=1)
    compare(out, duck(mid_dir), Q.MONTHLY_PARTICIPATION_SQL, ["month"])
    again = MS.run_participation(spark, r_dir, a_dir, state)
    compare(again, duck(mid_dir), Q.MONTHLY_PARTICIPATION_SQL, ["month"])


def test_resale_and_activity_streams_in_pieces(spark, duck, compare, mid_dir, scratch):
    resale_parts = _split(mid_dir, "resale_flats", f"{scratch}/prep_r",
                          [f"hash(block, street_name, month) % 4 = {k}" for k in range(4)])
    _stage(resale_parts, f"{scratch}/resale")
    out = MS.run_resale_monthly(spark, f"{scratch}/resale", f"{scratch}/s1", max_files=1)
    compare(out, duck(mid_dir), Q.MONTHLY_TRANSACTIONS_SQL, ["month"])
    agent_parts = _split(mid_dir, "agent_records", f"{scratch}/prep_a",
                         ["transaction_date >= 'M'", "transaction_date < 'M' OR transaction_date IS NULL"])
    _stage(agent_parts[:1], f"{scratch}/agents")
    MS.run_agent_activity(spark, f"{scratch}/agents", f"{scratch}/s2", max_files=1)
    _stage(agent_parts[1:], f"{scratch}/agents")
    out = MS.run_agent_activity(spark, f"{scratch}/agents", f"{scratch}/s2", max_files=1)
    compare(out, duck(mid_dir), Q.STREAM_AGENT_ACTIVITY_SQL, None)


def test_auction_stream_with_split_keys_across_batches(spark, duck, compare, mid_dir, scratch):
    parts = _split(mid_dir, "auction_results", f"{scratch}/prep",
                   [f"hash(quota, premium, bids_received) % 3 = {k}" for k in range(3)])
    _stage(parts[:2], f"{scratch}/raw")
    AS.run_rounds_stream(spark, f"{scratch}/raw", f"{scratch}/state", max_files=1)
    _stage(parts[2:], f"{scratch}/raw")
    out = AS.run_rounds_stream(spark, f"{scratch}/raw", f"{scratch}/state", max_files=1)
    compare(out, duck(mid_dir), E.AUCTION_RESULTS_INGEST_SQL, None)


def test_merge_batches_and_skip_repeats(spark, duck, compare, mid_dir, scratch):
    parts = _split(mid_dir, "auction_results", f"{scratch}/prep",
                   [f"hash(quota, premium, month) % 3 = {k}" for k in range(3)])
    store = f"{scratch}/store"
    frames = [spark.read.schema(AUCTION_RESULTS).parquet(p) for p in parts]
    assert AS.merge_batch(spark, frames[0], store, "batch 0")
    assert AS.merge_batch(spark, frames[1], store, "batch 1")
    assert not AS.merge_batch(spark, frames[1], store, "batch 1")
    assert AS.merge_batch(spark, frames[2], store, "batch 2")
    assert not AS.merge_batch(spark, frames[0], store, "batch 0")
    compare(AS.stored_rounds(spark, store), duck(mid_dir), E.AUCTION_RESULTS_INGEST_SQL, None)


def test_equal_batches_and_any_batch_id(spark, scratch):
    # made up for the test: two publications of one equal row, and ids that need escaping in folder names
    row = [("2020-01", 1, "Category A", "100", "90", "120", "30000")]
    raw = spark.createDataFrame(row, AUCTION_RESULTS)
    ids = ["2020-01-01T00:00", "a/b=c", "1e5"]
    for batch_id in ids:
        assert AS.merge_batch(spark, raw, f"{scratch}/store", batch_id)
    assert not AS.merge_batch(spark, raw, f"{scratch}/store", ids[0])
    assert [r["quota"] for r in AS.stored_rounds(spark, f"{scratch}/store").collect()] == [300.0]


def test_empty_feed_gives_an_empty_table(spark, scratch):
    spark.createDataFrame([], AUCTION_RESULTS).write.parquet(f"{scratch}/raw")
    out = AS.run_rounds_stream(spark, f"{scratch}/raw", f"{scratch}/state")
    assert out.count() == 0 and "premium" in out.columns


def test_replayed_batches_change_nothing(spark, scratch):
    # made up for the test: the totals of four batches, of which two are handed over again, as after a stop
    handle = AS.rounds_handler(f"{scratch}/state")
    for batch_id in [0, 1, 1, 2, 2, 3]:
        rows = [(f"20{18 + k % 2}-01", 1, "Category A", str(k + 1), "1", "2", "30000") for k in range(batch_id + 1)]
        changed = AS.partial_sums(spark.createDataFrame(rows, AUCTION_RESULTS)).where(f"year(month) = {2018 + batch_id % 2}")
        handle(changed, batch_id)
    rounds = I.read_table(spark, f"{scratch}/state", "rounds", AS.ROUND_SCHEMA).orderBy("month").collect()
    assert [(r["quota"], r["bids_success"], r["premium"]) for r in rounds] == [(4.0, 2.0, 30000.0), (6.0, 2.0, 30000.0)]


def test_streams_over_csv_files(spark, duck, compare, small_dir, scratch):
    # the columns of the files are in another order than the declared one
    for name, order in {"resale_flats": "resale_price", "agent_records": "town"}.items():
        con = duckdb.connect()
        os.makedirs(f"{scratch}/{name}.csv")
        for k in range(2):
            con.execute(f"COPY (SELECT {order}, * EXCLUDE ({order}) FROM read_parquet('{small_dir}/{name}.parquet') "
                        f"WHERE hash(town) % 2 = {k}) TO '{scratch}/{name}.csv/part-{k}.csv' (FORMAT CSV, HEADER)")
    out = MS.run_participation(spark, f"{scratch}/resale_flats.csv", f"{scratch}/agent_records.csv", f"{scratch}/state", max_files=1)
    compare(out, duck(small_dir), Q.MONTHLY_PARTICIPATION_SQL, ["month"])


def test_stop_between_totals_and_table(spark, duck, compare, small_dir, scratch, monkeypatch):
    write = I.overwrite_years

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(I, "overwrite_years", stop)
    with pytest.raises(StreamingQueryException):
        AS.run_rounds_stream(spark, f"{small_dir}/auction_results.parquet", f"{scratch}/state")
    monkeypatch.setattr(I, "overwrite_years", write)
    out = AS.run_rounds_stream(spark, f"{small_dir}/auction_results.parquet", f"{scratch}/state")
    compare(out, duck(small_dir), E.AUCTION_RESULTS_INGEST_SQL, None)


def test_landing_of_agent_records(spark, scratch):
    # names made up for the test; cells hold commas, quotes, line breaks and spaces
    head = "town,salesperson_name,transaction_date,salesperson_reg_num,property_type,transaction_type,represented,district,general_location\n"
    os.makedirs(f"{scratch}/feed.csv")

    def arrive(name: str, rows: str) -> None:
        with open(f"{scratch}/feed.csv/{name}.csv", "w") as file:
            file.write(head + rows)

    arrive("a", '" BEDOK","LEE, ""ANNA""\nB",jan-2017 ,R1,HDB,RESALE,BUYER,-,\n" BEDOK","LEE, ""ANNA""\nB",jan-2017 ,R1,HDB,RESALE,BUYER,-,\n')
    typed, _ = MS.land_agent_records(spark, f"{scratch}/feed.csv", f"{scratch}/state", max_files=1)
    assert typed.count() == 2
    arrive("b", 'YISHUN,TAN,2017-01,"",HDB,RESALE,SELLER,-,-\n')
    arrive("c", 'YISHUN,TAN,MAR-2016,"",HDB,RESALE,SELLER,-,-\n')
    typed, apart = MS.land_agent_records(spark, f"{scratch}/feed.csv", f"{scratch}/state", max_files=1)
    first = ("2017-01-01", 'LEE, "ANNA"\nB', "R1", "HDB", "RESALE", "BUYER", " BEDOK", "-", None)
    assert sorted((str(r[0]), *r[1:]) for r in typed.collect()) == [
        ("2016-03-01", "TAN", None, "HDB", "RESALE", "SELLER", "YISHUN", "-", "-"), first, first]
    assert [tuple(r) for r in apart.collect()] == [("TAN", "2017-01", None, "HDB", "RESALE", "SELLER", "YISHUN", "-", "-")]


def test_many_small_files_share_a_batch(spark, duck, compare, small_dir, scratch, monkeypatch):
    for table in ("resale_flats", "agent_records"):
        _split(small_dir, table, f"{scratch}/{table}.parquet", [f"hash(town, month) % 6 = {i}" if table == "resale_flats" else
                                                                f"hash(salesperson_name) % 6 = {i}" for i in range(6)])
    monkeypatch.setattr(MS, "run_dir", lambda spark, job: f"{scratch}/state")
    out = MS.market_monthly_refresh(spark, scratch)
    compare(out, duck(small_dir), Q.MONTHLY_PARTICIPATION_SQL, ["month"])
    assert len([f for f in os.listdir(f"{scratch}/state/checkpoint/commits") if f.isdigit()]) == 1


def test_waiting_agent_records_land_in_batches_of_bounded_size(spark, duck, small_dir, scratch, monkeypatch):
    os.makedirs(f"{scratch}/feed.csv")
    for k in range(6):
        duckdb.sql(f"COPY (SELECT * FROM read_parquet('{small_dir}/agent_records.parquet') WHERE hash(salesperson_name) % 6 = {k}) "
                   f"TO '{scratch}/feed.csv/part-{k}.csv' (FORMAT CSV, HEADER)")
    size = sum(os.path.getsize(f"{scratch}/feed.csv/{name}") for name in os.listdir(f"{scratch}/feed.csv"))
    monkeypatch.setattr(MS, "LANDING_BYTES", size // 2)
    typed, apart = MS.land_agent_records(spark, f"{scratch}/feed.csv", f"{scratch}/state")
    assert len([f for f in os.listdir(f"{scratch}/state/checkpoint/commits") if f.isdigit()]) > 1
    assert typed.count() + apart.count() == duck(small_dir).execute("SELECT count(*) FROM agent_records").fetchone()[0]
