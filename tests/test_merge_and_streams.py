import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from rows import LATER, LOAD, d, staging_df
from tillroll import schemas
from tillroll.operators import merge
from tillroll.plans.merge import current_buckets, upsert_batches, upsert_in_load_order
from tillroll.sources import storage
from tillroll.streaming import jobs

MID = dt.datetime(2024, 8, 7, 11, 5, tzinfo=dt.timezone.utc)

ROWS = [
    (1, 1, 1, 1, d("2024-01-01"), 100, "North", LOAD),
    (1, 1, 1, 1, d("2024-01-01"), 100, "North", LOAD),  # stored twice in one batch
    (2, 2, 2, 2, d("2024-01-02"), 200, "South", LOAD),
    (3, None, None, None, None, None, None, LOAD),
    (2, 2, 2, 2, d("2024-01-02"), 200, "South", MID),  # retry of an earlier row
    (4, 4, 4, 4, d("2023-12-31"), 400, "East", MID),  # late sale
    (1, 1, 1, 1, d("2024-01-01"), 110, "North", LATER),  # corrected re-send
]


def _as_set(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_merge_in_order_equals_merge_at_once(spark, scratch):
    staging = staging_df(spark, ROWS)
    at_once = merge.merge_all(staging)
    in_order = upsert_in_load_order(spark, staging, f"{scratch}/current")
    cols = merge.CURRENT_COLUMNS
    assert _as_set(at_once, cols) == _as_set(in_order, cols)
    got = {r.sale_id: (r.sale_amount, r.loaded_at) for r in at_once.collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 110, 2: 200, 3: None, 4: 400}
    again = upsert_batches(spark, staging.filter(F.col("loaded_at") == F.lit(MID)), f"{scratch}/current")
    assert _as_set(again, cols) == _as_set(at_once, cols)


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    from tillroll.plans.merge import BUCKET_WIDTH

    table = f"{scratch}/current"
    far = [(5 * BUCKET_WIDTH + 1, 1, 1, 1, d("2024-01-01"), 10, "West", LOAD)]
    upsert_batches(spark, staging_df(spark, ROWS[:4] + far), table)
    before = current_buckets(spark, table)
    upsert_batches(spark, staging_df(spark, ROWS[4:]), table)
    after = current_buckets(spark, table)
    assert before["id_bucket=5"] == after["id_bucket=5"] and before["id_bucket=0"] != after["id_bucket=0"]
    got = {r.sale_id: r.sale_amount for r in jobs.read_current_sales(spark, table).collect()}
    assert got == {1: 110, 2: 200, 3: None, 4: 400, 5 * BUCKET_WIDTH + 1: 10}


def test_stopped_merge_loses_no_row(spark, scratch):
    table = f"{scratch}/current"
    upsert_batches(spark, staging_df(spark, ROWS[:4]), table)
    # what a merge leaves that stops before its commit: one of its buckets, without a marker
    staging_df(spark, ROWS[5:6]).write.parquet(f"{table}/v-9999999999999-stopped/id_bucket=0")
    assert {r.sale_id for r in jobs.read_current_sales(spark, table).collect()} == {1, 2, 3}
    upsert_batches(spark, staging_df(spark, ROWS[4:]), table)
    got = {r.sale_id: r.sale_amount for r in jobs.read_current_sales(spark, table).collect()}
    assert got == {1: 110, 2: 200, 3: None, 4: 400}


def test_merge_fails_on_two_rows_in_one_batch(spark, scratch):
    bad = staging_df(spark, [(1, 1, 1, 1, d("2024-01-01"), 100, "North"), (1, 1, 1, 1, d("2024-01-01"), 101, "North")])
    with pytest.raises(Exception, match="two different rows"):
        upsert_batches(spark, bad, f"{scratch}/current")


def test_merge_of_several_batches_fails_on_two_rows_in_an_earlier_one(spark, scratch):
    first = [(1, 1, 1, 1, d("2024-01-01"), amount, "North", LOAD) for amount in (100, 101)]
    later = [(1, 1, 1, 1, d("2024-01-01"), 102, "North", LATER)]
    with pytest.raises(Exception, match="two different rows"):
        upsert_batches(spark, staging_df(spark, first + later), f"{scratch}/current")


def test_merging_in_order_takes_few_merges_and_one_file_a_bucket(spark, scratch):
    loads = [LOAD + dt.timedelta(minutes=i) for i in range(9)]
    rows = [(i, i, 1, 1, d("2024-01-01"), n, "North", t) for n, t in enumerate(loads) for i in range(n, 40)]
    table = f"{scratch}/current"
    got = {r.sale_id: r.sale_amount for r in upsert_in_load_order(spark, staging_df(spark, rows), table).collect()}
    assert got == {i: min(i, 8) for i in range(40)}
    assert len(storage.committed_versions(spark, table)) <= 4
    (bucket,) = current_buckets(spark, table).values()
    assert len([n for n in storage._Fs(spark, bucket).children() if n.endswith(".parquet")]) == 1


def _landing(spark, scratch, rows):
    """Write each loaded_at of ``rows`` as one file, in loaded_at order, into a new folder."""
    landing = f"{scratch}/landing"
    staging = staging_df(spark, rows)
    times = sorted({r[7] for r in rows})
    fs = storage._Fs(spark, landing)
    fs.fs.mkdirs(fs.path)
    jvm = spark.sparkContext._jvm
    for i, t in enumerate(times):
        part = f"{scratch}/part{i}"
        staging.filter(F.col("loaded_at") == F.lit(t)).coalesce(1).write.parquet(part)
        pfs = storage._Fs(spark, part)
        for name in pfs.children():
            if name.endswith(".parquet"):
                pfs.fs.rename(pfs.child(name), jvm.org.apache.hadoop.fs.Path(fs.path, f"load-{i}.parquet"))
        time.sleep(0.02)
    return landing


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_streaming_summary_and_restart(spark, scratch):
    landing = _landing(spark, scratch, ROWS)
    _finish(jobs.summary_stream(spark, landing, f"{scratch}/summary", f"{scratch}/ck"))
    out = {(r.product_id, r.region): (r.count_sales, r.sum_sales) for r in
           jobs.read_current(spark, f"{scratch}/summary", schemas.SUMMARY).collect()}
    assert out == {(1, "North"): (2, 210), (2, "South"): (1, 200), (None, None): (1, None), (4, "East"): (1, 400)}
    # Running again on the same checkpoint finds nothing new and changes nothing.
    _finish(jobs.summary_stream(spark, landing, f"{scratch}/summary", f"{scratch}/ck"))
    again = {(r.product_id, r.region): (r.count_sales, r.sum_sales) for r in
             jobs.read_current(spark, f"{scratch}/summary", schemas.SUMMARY).collect()}
    assert again == out


def test_streaming_dedup_daily_monitor_upsert(spark, scratch):
    landing = _landing(spark, scratch, ROWS)
    _finish(jobs.dedup_stream(spark, landing, f"{scratch}/records", f"{scratch}/ck1"))
    records = jobs.read_dedup_output(spark, f"{scratch}/records")
    assert records.count() == 5
    firsts = {(r.sale_id, r.sale_amount): r.first_loaded_at for r in records.collect()}
    assert firsts[(2, 200)] == min(firsts.values())
    _finish(jobs.daily_revenue_stream(spark, landing, f"{scratch}/daily", f"{scratch}/ck2"))
    daily = {r.sale_date: (r.n_sales, r.revenue) for r in jobs.read_current(spark, f"{scratch}/daily").collect()}
    assert daily == {d("2024-01-01"): (2, 210), d("2024-01-02"): (1, 200), None: (1, None), d("2023-12-31"): (1, 400)}
    _finish(jobs.load_monitor_stream(spark, landing, f"{scratch}/monitor", f"{scratch}/ck3"))
    monitor = jobs.read_current(spark, f"{scratch}/monitor")
    assert monitor.count() == 3 and monitor.agg(F.sum("n_rows")).collect()[0][0] == len(ROWS)
    _finish(jobs.upsert_stream(spark, landing, f"{scratch}/current", f"{scratch}/ck4"))
    current = {r.sale_id: r.sale_amount for r in jobs.read_current_sales(spark, f"{scratch}/current").collect()}
    assert current == {1: 110, 2: 200, 3: None, 4: 400}


def test_state_partitions_leave_session_setting_unchanged(spark, scratch):
    landing = _landing(spark, scratch, ROWS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    _finish(jobs.summary_stream(spark, landing, f"{scratch}/summary", f"{scratch}/ck", state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = storage._Fs(spark, f"{scratch}/ck/state/0")
    assert sorted(n for n in state.children() if n.isdigit()) == ["0", "1", "2"]


@pytest.mark.parametrize("files", [1, 2, 500])
def test_first_arrivals_do_not_depend_on_micro_batches(spark, scratch, files):
    landing = _landing(spark, scratch, ROWS)
    _finish(jobs.dedup_stream(spark, landing, f"{scratch}/records", f"{scratch}/ck1", max_files_per_trigger=files, state_partitions=2))
    records = jobs.read_dedup_output(spark, f"{scratch}/records").withColumn("t", F.unix_seconds("first_loaded_at")).collect()
    load, mid, later = (int(t.timestamp()) for t in (LOAD, MID, LATER))
    assert sorted((r.sale_id, r.sale_amount or 0, r.t) for r in records) == [
        (1, 100, load), (1, 110, later), (2, 200, load), (3, 0, load), (4, 400, mid)
    ]
    _finish(jobs.daily_revenue_stream(spark, landing, f"{scratch}/daily", f"{scratch}/ck2", max_files_per_trigger=files, state_partitions=2))
    daily = jobs.read_current(spark, f"{scratch}/daily").withColumn("t", F.unix_seconds("last_loaded_at")).collect()
    assert {r.sale_date: (r.n_sales, r.revenue, r.t) for r in daily} == {
        d("2024-01-01"): (2, 210, later), d("2024-01-02"): (1, 200, load), None: (1, None, load), d("2023-12-31"): (1, 400, mid)
    }


def test_a_backlog_of_loads_takes_one_micro_batch(spark, scratch):
    landing = _landing(spark, scratch, ROWS)
    query = jobs.load_monitor_stream(spark, landing, f"{scratch}/monitor", f"{scratch}/ck", state_partitions=2)
    _finish(query)
    assert jobs.read_current(spark, f"{scratch}/monitor").count() == 3
    assert len(storage.committed_versions(spark, f"{scratch}/monitor")) == 1


def test_repeats_are_found_without_state_and_new_records_appended_once(spark, scratch):
    landing = _landing(spark, scratch, ROWS)
    table = f"{scratch}/records"
    _finish(jobs.dedup_stream(spark, landing, table, f"{scratch}/ck", max_files_per_trigger=1))
    assert not storage._Fs(spark, f"{scratch}/ck/state").exists()
    before = sorted(jobs.read_dedup_output(spark, table).collect(), key=repr)
    # a micro-batch that is processed again replaces its own records only
    again = staging_df(spark, [r for r in ROWS if r[7] == MID])
    assert [r.sale_id for r in jobs._append_new_records(again, 1, table).collect()] == [4]
    assert sorted(jobs.read_dedup_output(spark, table).collect(), key=repr) == before


def test_merging_stream_spreads_its_work_as_the_session_does(spark, scratch, monkeypatch):
    landing, seen = _landing(spark, scratch, ROWS[:4]), []
    monkeypatch.setattr(
        "tillroll.plans.merge.upsert_batches",
        lambda session, batch, table: seen.append(session.conf.get("spark.sql.shuffle.partitions")),
    )
    _finish(jobs.upsert_stream(spark, landing, f"{scratch}/current", f"{scratch}/ck", state_partitions=1))
    assert seen == [spark.conf.get("spark.sql.shuffle.partitions")]


@pytest.mark.parametrize("files", [1, 2])
def test_summary_state_has_a_row_per_file_and_not_per_sale(spark, scratch, files):
    landing, summary = _landing(spark, scratch, ROWS), f"{scratch}/summary"
    query = jobs.summary_stream(spark, landing, summary, f"{scratch}/ck", max_files_per_trigger=files, state_partitions=2)
    _finish(query)
    assert sum(state["numRowsUpdated"] for p in query.recentProgress for state in p["stateOperators"]) == 3
    assert {(r.product_id, r.region): (r.count_sales, r.sum_sales) for r in jobs.read_current(spark, summary).collect()} == {
        (1, "North"): (2, 210), (2, "South"): (1, 200), (None, None): (1, None), (4, "East"): (1, 400)
    }


def test_summary_counts_a_stopped_micro_batch_once(spark, scratch):
    landing, summary, checkpoint = _landing(spark, scratch, ROWS), f"{scratch}/summary", f"{scratch}/ck"
    first = jobs.summary_stream(spark, landing, summary, checkpoint, max_files_per_trigger=1, state_partitions=2)
    _finish(first)
    before = sorted(jobs.read_current(spark, summary).collect(), key=repr)
    # without its commit the last micro-batch counts as stopped, and a restart processes it again
    commits = storage._Fs(spark, f"{checkpoint}/commits")
    commits.delete(commits.child("2"))
    again = jobs.summary_stream(spark, landing, summary, checkpoint)
    _finish(again)
    assert len(storage.committed_versions(spark, summary)) == 4
    assert sorted(jobs.read_current(spark, summary).collect(), key=repr) == before
    # neither run looked up single sales: three files, and the last of them once more
    assert sum(state["numRowsUpdated"] for q in (first, again) for p in q.recentProgress for state in p["stateOperators"]) == 4


def test_summary_compares_sales_in_as_many_tasks_as_they_need(spark, scratch, monkeypatch):
    landing, seen, append = _landing(spark, scratch, ROWS), [], jobs._append_new_records

    def watched(batch, epoch_id, records):
        conf = batch.sparkSession.conf
        seen.append((conf.get("spark.sql.shuffle.partitions"), conf.get("spark.sql.adaptive.enabled")))
        return append(batch, epoch_id, records)

    monkeypatch.setattr(jobs, "_append_new_records", watched)
    _finish(jobs.summary_stream(spark, landing, f"{scratch}/summary", f"{scratch}/ck", state_partitions=1))
    # the single partition is for the state alone
    assert seen == [(spark.conf.get("spark.sql.shuffle.partitions"), "true")]
    assert storage._Fs(spark, f"{scratch}/ck/state/0").exists()
