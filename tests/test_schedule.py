"""The backfill of all daily runs against replaying them one after another."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import canon_rows
from table_folders import data_dir
from vulnlake.functions.batches import batch_date
from vulnlake.plans import bronze, normalize, schedule, silver
from vulnlake.sources import tables


@pytest.fixture(scope="module")
def records(spark):
    """The smallest tables, with landings moved together so that reload windows overlap."""
    rows = tables.cve_records(spark, data_dir("sf0.001"))
    day = F.datediff(F.to_date("landed_at"), F.lit("2022-01-01"))
    moved = F.timestamp_add("DAY", -(day - F.floor(day / 4)), "landed_at").cast("timestamp_ntz")
    return rows.withColumn("landed_at", moved).checkpoint()


def replayed(records):
    """Rows that each daily run inserts, by table, from the landings up to its date."""
    cve = [r.asDict() for r in normalize.normalize_cve_rows(records).collect()]
    score = [r.asDict() for r in normalize.normalize_cvss_rows(records).collect()]
    reference = [r.asDict() for r in normalize.normalize_reference_rows(records).collect()]
    landings = {(r[0], r[1]) for r in records.select("source_file", "landed_at").distinct().collect()}
    batch = {r[0]: r[1] for r in records.select("source_file", batch_date(F.col("source_file"))).distinct().collect()}
    low = dt.datetime.min
    state, log, totals = {name: {} for name in schedule.TABLES}, [], {}
    for day in sorted({at.date() for _, at in landings}):
        latest, newest = {}, {}
        for r in cve:
            key = (r["ingested_at"], r["source_file"], r["last_modified"] or low, r["position"])
            if r["ingested_at"].date() <= day and key > latest.get(r["cve_id"], ((low,),))[0]:
                latest[r["cve_id"]] = (key, r)
        for file, at in landings:
            if at.date() <= day:
                newest[file] = max(newest.get(file, low), at)
        last = max((r["ingested_at"].date() for _, r in latest.values()), default=None)
        inserted = {"silver_cve": [r for _, r in latest.values() if r["ingested_at"].date() == last]}
        for name, rows in {"silver_cvss": score, "silver_references": reference}.items():
            held = [r for r in rows if newest.get(r["source_file"]) == r["ingested_at"]]
            top = max((batch[r["source_file"]] for r in held), default=None)
            inserted[name] = [r for r in held if batch[r["source_file"]] == top]
        for name, rows in inserted.items():
            gone = [d for d in state[name] if (day - d).days <= 7]
            deleted = sum(len(state[name].pop(d)) for d in gone)
            state[name][day] = rows
            totals[name] = totals.get(name, 0) - deleted + len(rows)
            log.append((day, name, deleted, len(rows), totals[name]))
    return sorted(log), state


def test_backfill_equals_replay_and_resumes(spark, records):
    log, state = replayed(records)
    assert any(deleted for _, _, deleted, _, _ in log) and len({total for *_, total in log}) > 5
    folder = tempfile.mkdtemp(prefix="run-schedule-", dir="/tmp")
    half = log[len(log) // 2][0]
    early = schedule.backfill_silver(spark, records.where(F.to_date("landed_at") <= F.lit(half)), folder)
    assert sorted(map(tuple, early.collect())) == [r for r in log if r[0] <= half]
    for _ in range(2):  # the rest, then a repeated run
        assert sorted(map(tuple, schedule.backfill_silver(spark, records, folder).collect())) == log
        for name, table in schedule.silver_tables(spark, folder).items():
            columns = schedule.TABLES[name]
            want = [(*(r[c] for c in columns), day) for day, rows in state[name].items() for r in rows]
            assert canon_rows(table.select(*columns, "load_date").collect()) == canon_rows(want)


def test_one_run_loads_what_the_latest_batch_jobs_select(spark, records):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-schedule-", dir="/tmp"), "silver")
    schedule.backfill_silver(spark, records, folder)
    stored = schedule.silver_tables(spark, folder)["silver_cvss"]
    newest = stored.where(F.col("load_date") == stored.agg(F.max("load_date")).first()[0])
    want = silver.silver_cvss_latest_batch(bronze.bronze_cvss_state(records)).select(*schedule.TABLES["silver_cvss"])
    assert canon_rows(newest.select(*schedule.TABLES["silver_cvss"]).collect()) == canon_rows(want.collect())
