"""Streaming jobs: several micro-batches, a stop and a restart, and a
replayed batch all give the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from salescope.plans import jobs
from salescope.schema import PAYMENT_SCHEMA, SALES_SCHEMA
from salescope.streaming import payments as P
from salescope.streaming import sales as S


def _landing(spark, base, table, order_col, parts):
    """Write the table as ``parts`` Parquet files in ``order_col`` order;
    returns (landing folder, list of file tables to drop in later)."""
    t = pq.read_table(os.path.join(base, f"{table}.parquet")).sort_by(order_col)
    n = t.num_rows
    chunks = [t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    return tempfile.mkdtemp(prefix="salescope-landing-"), chunks


def _drop(landing, chunks, start, stop):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(landing, f"part-{i:04d}.parquet"))


@pytest.fixture(scope="module")
def pay_run(spark, odd):
    landing, chunks = _landing(spark, odd, "pos_transactions", "received_at", 4)
    root = tempfile.mkdtemp(prefix="salescope-pos-")
    paths = P.paths(root)
    _drop(landing, chunks, 0, 2)

    def run():
        stream = P.payment_stream(spark, landing, max_files_per_trigger=1)
        P.ingest_payments(stream, paths["payments"], os.path.join(root, "ck_ingest"))
        ingested = P.ingested_stream(spark, paths["payments"])
        P.daily_store_revenue(ingested, paths["daily"], os.path.join(root, "ck_daily"))
        P.hourly_windows(P.ingested_stream(spark, paths["payments"]), paths["hourly"],
                         os.path.join(root, "ck_hourly"))
        P.customer_running_spend(P.ingested_stream(spark, paths["payments"]), paths["customers"],
                                 os.path.join(root, "ck_customers"))
        P.late_arrivals(P.ingested_stream(spark, paths["payments"]), paths["late"],
                        os.path.join(root, "ck_late"))

    run()                      # first two files, then the job stops
    _drop(landing, chunks, 2, 4)
    run()                      # restart picks up the rest
    run()                      # nothing new: nothing changes
    return paths


def test_ingest_keeps_first_message_once(spark, odd, pay_run):
    assert_same_rows(P.read_payments(spark, pay_run["payments"]), P.POS_STREAM_INGEST_SQL, odd)


def test_daily_store_revenue(spark, odd, pay_run):
    assert_same_rows(P.read_daily_store_revenue(spark, pay_run["daily"]),
                     P.POS_DAILY_STORE_REVENUE_STREAM_SQL, odd)


def test_hourly_windows(spark, odd, pay_run):
    assert_same_rows(P.read_hourly_windows(spark, pay_run["hourly"]), P.POS_HOURLY_WINDOWS_SQL, odd)


def test_customer_spend(spark, odd, pay_run):
    assert_same_rows(P.read_customer_running_spend(spark, pay_run["customers"]),
                     P.POS_CUSTOMER_RUNNING_SPEND_SQL, odd)


def test_late_arrivals(spark, odd, pay_run):
    assert_same_rows(P.read_late_arrivals(spark, pay_run["late"]), P.POS_LATE_ARRIVALS_SQL, odd)


def test_replayed_ingest_batch_adds_nothing(spark, odd):
    root = tempfile.mkdtemp(prefix="salescope-replay-")
    batch = spark.read.parquet(os.path.join(odd, "pos_transactions.parquet")).limit(500)
    sink = P._ingest_batch(os.path.join(root, "payments"))
    sink(batch, 0)
    first = P.read_payments(spark, os.path.join(root, "payments")).count()
    sink(batch, 0)
    assert P.read_payments(spark, os.path.join(root, "payments")).count() == first


@pytest.fixture(scope="module")
def sales_run(spark, odd):
    landing, chunks = _landing(spark, odd, "retail_sales", "loaded_at", 5)
    root_m = tempfile.mkdtemp(prefix="salescope-monthly-")
    root_r = tempfile.mkdtemp(prefix="salescope-rfm-")
    _drop(landing, chunks, 0, 3)

    def run():
        S.current_monthly(S.sales_stream(spark, landing, max_files_per_trigger=1), root_m,
                          os.path.join(root_m, "ck"))
        S.customer_rfm(S.sales_stream(spark, landing, max_files_per_trigger=1), root_r,
                       os.path.join(root_r, "ck"))

    run()
    _drop(landing, chunks, 3, 5)
    run()
    return root_m, root_r


def test_current_monthly_retracts_corrections(spark, odd, sales_run):
    assert_same_rows(S.read_current_monthly(spark, sales_run[0]),
                     S.SALES_CURRENT_MONTHLY_STREAM_SQL, odd)


def test_version_table_holds_current_rows(spark, odd, sales_run):
    from salescope.operators.quality import SALES_CURRENT_ROWS_SQL
    assert_same_rows(S.current_rows(spark, os.path.join(sales_run[0], "versions")),
                     SALES_CURRENT_ROWS_SQL, odd)


def test_customer_rfm_incremental(spark, odd, sales_run):
    assert_same_rows(S.read_customer_rfm(spark, sales_run[1]), S.CUSTOMER_RFM_INCREMENTAL_SQL, odd)


def test_replayed_monthly_batch_is_idempotent(spark, odd):
    root = tempfile.mkdtemp(prefix="salescope-monthly-replay-")
    rows = spark.read.parquet(os.path.join(odd, "retail_sales.parquet"))
    a, b = rows.where("id % 2 = 0"), rows.where("id % 2 = 1")
    sink = S._monthly_batch(root)
    sink(a, 0)
    sink(b, 1)
    once = sorted(map(str, S.read_current_monthly(spark, root).collect()))
    sink(b, 1)
    assert sorted(map(str, S.read_current_monthly(spark, root).collect())) == once
    assert_same_rows(S.read_current_monthly(spark, root), S.SALES_CURRENT_MONTHLY_STREAM_SQL, odd)



def test_correction_moving_a_sale_between_customers(spark):
    import datetime as dt
    from salescope.operators.customers import rfm_customer_scores
    from salescope.operators.quality import sales_current_rows
    from salescope.schema import SALES_SCHEMA

    def row(i, customer, amount, loaded):
        return (i, dt.date(2024, 12, 1), "10:00:00", customer, "Male", 30, "Toys", 1, amount,
                amount / 2, amount, 1, dt.datetime(2024, 12, loaded))

    # Made-up loads: sale 1 is first booked to customer 7, then corrected to
    # customer 8; sale 2 of customer 7 is re-sent unchanged; sale 3 has no card.
    batches = [[row(1, 7, 10.0, 2), row(2, 7, 20.0, 2), row(3, None, 5.0, 2)],
               [row(1, 8, 10.0, 3), row(2, 7, 20.0, 2)],
               [row(2, 9, 20.0, 4)]]
    root = tempfile.mkdtemp(prefix="salescope-rfm-move-")
    sink = S._rfm_batch(root)
    seen = []
    for epoch, rows in enumerate(batches):
        df = spark.createDataFrame(rows, SALES_SCHEMA)
        sink(df, epoch)
        sink(df, epoch)                      # a replayed batch changes nothing
        seen += rows
        expected = rfm_customer_scores(sales_current_rows(spark.createDataFrame(seen, SALES_SCHEMA)))
        got = S.read_customer_rfm(spark, root)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    final = {r.customer_id: r.frequency for r in S.read_customer_rfm(spark, root).collect()}
    assert final == {8: 1, 9: 1, None: 1}


def _stops_halfway(monkeypatch, module):
    """Make a job fail after its third batch has written half of its rows, once per table."""
    whole = module.write_batch
    stopped = []

    def write(rows, path, batch, *partition_by):
        if batch == 2 and path not in stopped:
            stopped.append(path)
            whole(rows.sample(0.5, 1), path, batch, *partition_by)
            raise RuntimeError("stopped")
        whole(rows, path, batch, *partition_by)
    monkeypatch.setattr(module, "write_batch", write)


@pytest.mark.parametrize("job", ["daily", "hourly", "customers", "late"])
def test_payment_job_stopped_in_mid_write(spark, odd, monkeypatch, job):
    landing, chunks = _landing(spark, odd, "pos_transactions", "received_at", 4)
    root = tempfile.mkdtemp(prefix="salescope-stop-")
    _drop(landing, chunks, 0, 4)
    P.ingest_payments(P.payment_stream(spark, landing, max_files_per_trigger=1), root + "/payments", root + "/ingest")
    run, read, sql = {"daily": (P.daily_store_revenue, P.read_daily_store_revenue, P.POS_DAILY_STORE_REVENUE_STREAM_SQL),
                      "hourly": (P.hourly_windows, P.read_hourly_windows, P.POS_HOURLY_WINDOWS_SQL),
                      "customers": (P.customer_running_spend, P.read_customer_running_spend, P.POS_CUSTOMER_RUNNING_SPEND_SQL),
                      "late": (P.late_arrivals, P.read_late_arrivals, P.POS_LATE_ARRIVALS_SQL)}[job]

    def start():
        run(spark.readStream.schema(P._LEDGER_SCHEMA).option("maxFilesPerTrigger", 5).parquet(root + "/payments"),
            root + "/result", root + "/checkpoint")
    _stops_halfway(monkeypatch, P)
    with pytest.raises(Exception):
        start()
    start()
    assert_same_rows(read(spark, root + "/result"), sql, odd)


@pytest.mark.parametrize("job", ["monthly", "customers"])
def test_sales_job_stopped_in_mid_write(spark, odd, monkeypatch, job):
    landing, chunks = _landing(spark, odd, "retail_sales", "loaded_at", 4)
    root = tempfile.mkdtemp(prefix="salescope-stop-")
    _drop(landing, chunks, 0, 4)
    run, read, sql = {"monthly": (S.current_monthly, S.read_current_monthly, S.SALES_CURRENT_MONTHLY_STREAM_SQL),
                      "customers": (S.customer_rfm, S.read_customer_rfm, S.CUSTOMER_RFM_INCREMENTAL_SQL)}[job]
    _stops_halfway(monkeypatch, S)
    for _ in range(2):          # once while versions are written, once while changes are
        with pytest.raises(Exception):
            run(S.sales_stream(spark, landing, max_files_per_trigger=1), root, root + "/checkpoint")
    run(S.sales_stream(spark, landing, max_files_per_trigger=1), root, root + "/checkpoint")
    assert_same_rows(read(spark, root), sql, odd)


# --- tables stored as a folder of part files, as Spark writes them -------------

# Made up for these tests: sale 1 is corrected from 10 to 12, payment 1 is delivered twice.
_FOLDER_SALES = [(i, dt.date(2024, 12, 1), "10:00:00", customer, "Male", 30, "Toys", 1, amount, 5.0, amount, 1,
                  dt.datetime(2024, 12, loaded)) for i, customer, amount, loaded in
                 [(1, 7, 10.0, 2), (1, 7, 12.0, 3), (2, 8, 20.0, 2)]]
_FOLDER_PAYMENTS = [(i, 7, "S1", "card", amount, dt.datetime(2024, 12, 1, 10, paid), dt.datetime(2024, 12, 1, 11, received))
                    for i, amount, paid, received in [(1, 10.0, 55, 0), (1, 10.0, 55, 30), (2, 5.0, 40, 0)]]


@pytest.fixture(scope="module")
def folder_tables(spark):
    base = tempfile.mkdtemp(prefix="salescope-folders-")
    for name, rows, schema in (("retail_sales", _FOLDER_SALES, SALES_SCHEMA),
                               ("pos_transactions", _FOLDER_PAYMENTS, PAYMENT_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_customer_rfm_of_a_folder_table(spark, folder_tables):
    rows = jobs.customer_rfm_incremental(spark, folder_tables).collect()
    assert sorted((r.customer_id, r.frequency, r.monetary) for r in rows) == [(7, 1, 12.0), (8, 1, 20.0)]


def test_current_monthly_of_a_folder_table(spark, folder_tables):
    rows = jobs.sales_current_monthly_stream(spark, folder_tables).collect()
    assert [tuple(r) for r in rows] == [("2024-12", 2, 32.0, 22.0)]


def test_ingest_of_a_folder_table(spark, folder_tables):
    rows = jobs.pos_stream_ingest(spark, folder_tables).collect()
    assert sorted((r.transaction_id, r.received_at.minute) for r in rows) == [(1, 0), (2, 0)]


def test_customer_spend_of_a_folder_table(spark, folder_tables):
    rows = jobs.pos_customer_running_spend(spark, folder_tables).collect()
    assert [tuple(r) for r in rows] == [(7, 2, 15.0, dt.datetime(2024, 12, 1, 10, 40), dt.datetime(2024, 12, 1, 10, 55))]


def test_daily_store_revenue_of_a_folder_table(spark, folder_tables):
    rows = jobs.pos_daily_store_revenue_stream(spark, folder_tables).collect()
    assert [tuple(r) for r in rows] == [("S1", dt.date(2024, 12, 1), 2, 15.0)]


def test_hourly_windows_of_a_folder_table(spark, folder_tables):
    rows = jobs.pos_hourly_windows(spark, folder_tables).collect()
    assert [tuple(r) for r in rows] == [("S1", dt.datetime(2024, 12, 1, 10), dt.datetime(2024, 12, 1, 11), 2, 15.0)]


def test_late_arrivals_of_a_folder_table(spark, folder_tables):
    rows = jobs.pos_late_arrivals(spark, folder_tables).collect()
    assert [tuple(r) for r in rows] == [("S1", 2, 1, 0.5, 1200)]
