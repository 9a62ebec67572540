"""Streaming jobs: several micro-batches, a stop and a resume, replayed batches.

The patients, chart events and lab results here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from cohortflow.operators import cohort as co
from cohortflow.sources.tables import SCHEMAS
from cohortflow.streaming import jobs as sj
from cohortflow.streaming import feature_table, keyed_table

T0 = dt.datetime(2100, 1, 1)


def raw(spark, name, rows, cols):
    schema = SCHEMAS[name]
    full = [tuple(dict(zip(cols, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def land(df, folder, name):
    """Deliver one arrival: a folder of Parquet files under the landing folder."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def arrivals(folder):
    """Glob the stream reads: every Parquet file of every arrival."""
    return os.path.join(folder, "*", "*.parquet")


def test_index_dates_resume_without_loss(spark, workdir):
    pts = raw(spark, "patients", [
        (1, 10, 0, None), (2, 20, 1, "2100-03-01 10:00:00"), (3, 30, 0, None),
        (4, 10, 0, None), (5, 40, None, None)],
        ["row_id", "subject_id", "expire_flag", "dod"])
    charts = [(i, s, T0 + dt.timedelta(hours=h))
              for i, (s, h) in enumerate([(10, 5), (10, 2), (20, 9), (30, 1), (10, 50), (30, 70),
                                          (10, 3), (None, 99)])]
    cols = ["row_id", "subject_id", "charttime"]
    landing = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    # First two files arrive, the query catches up and stops.
    land(raw(spark, "chartevents", charts[:3], cols), landing, "part1")
    land(raw(spark, "chartevents", charts[3:5], cols), landing, "part2")
    sj.start_index_dates(spark, pts, arrivals(landing), out, ckpt, max_files_per_trigger=1)
    mid = {r.row_id: r.index_date for r in sj.read_index_dates(spark, out).collect()}
    assert mid[1] == T0 + dt.timedelta(hours=50)
    # Late file with an older time and a repeat; the query resumes from its checkpoint.
    land(raw(spark, "chartevents", charts[5:], cols), landing, "part3")
    sj.start_index_dates(spark, pts, arrivals(landing), out, ckpt, max_files_per_trigger=1)
    got = {r.row_id: r.index_date for r in sj.read_index_dates(spark, out).collect()}
    batch = {r.row_id: r.index_date
             for r in co.index_date(pts, raw(spark, "chartevents", charts, cols)).collect()}
    assert got == batch
    assert got[3] == T0 + dt.timedelta(hours=70)


def test_restart_after_compaction_takes_newer_patients(spark, workdir):
    cols = ["row_id", "subject_id", "expire_flag", "dod"]
    charts = raw(spark, "chartevents", [(1, 10, T0), (2, 20, T0 + dt.timedelta(days=1)), (3, 30, T0)],
                 ["row_id", "subject_id", "charttime"])
    landing = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    land(charts, landing, "a")
    first = raw(spark, "patients", [(1, 10, 0, None), (2, 20, 0, None)], cols)
    sj.start_index_dates(spark, first, arrivals(landing), out, ckpt)
    assert keyed_table.compact(spark, sj.chart_time_table(out), ["subject_id"]) is not None
    # Patient 20 has died since, and 30 and 40 are new.
    later = raw(spark, "patients", [(1, 10, 0, None), (2, 20, 1, "2100-06-01"), (3, 30, 0, None), (4, 40, 0, None)], cols)
    sj.start_index_dates(spark, later, arrivals(landing), out, ckpt)
    assert sorted(sj.read_index_dates(spark, out).collect()) == sorted(co.index_date(later, charts).collect())


def test_lab_counts_resume_and_replay(spark, workdir):
    cols = ["row_id", "subject_id", "itemid", "charttime", "valuenum"]
    labs = [(1, 1, 5, T0, 2.0), (2, 1, 5, T0, None), (3, 1, 6, T0, None), (4, None, 5, T0, 1.0),
            (5, 2, 5, T0 + dt.timedelta(days=1), 4.0), (6, 1, 5, T0 + dt.timedelta(days=2), 1.5),
            (7, 1, 5, T0, 2.0)]
    landing = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    land(raw(spark, "labevents", labs[:4], cols), landing, "a")
    sj.start_lab_event_counts(spark, arrivals(landing), out, ckpt)
    land(raw(spark, "labevents", labs[4:], cols), landing, "b")
    sj.start_lab_event_counts(spark, arrivals(landing), out, ckpt)
    got = {(r.subject_id, r.itemid): (r.events, r.valuenum_sum, r.last_charttime)
           for r in sj.read_lab_event_counts(spark, out).collect()}
    assert got == {(1, 5): (4, 5.5, T0 + dt.timedelta(days=2)), (1, 6): (1, None, T0),
                   (2, 5): (1, 4.0, T0 + dt.timedelta(days=1))}
    # Replaying a batch rewrites its own folder and changes nothing.
    last = max(int(d.split("=")[1]) for d in os.listdir(out) if d.startswith("batch="))
    stored = spark.read.parquet(keyed_table.batch_path(out, last))
    again = spark.createDataFrame(stored.collect(), stored.schema)
    keyed_table.upsert(again, out, last)
    assert {(r.subject_id, r.itemid): (r.events, r.valuenum_sum, r.last_charttime)
            for r in sj.read_lab_event_counts(spark, out).collect()} == got


def test_compaction_keeps_results_and_later_batches(spark, workdir):
    cols = ["row_id", "subject_id", "itemid", "charttime", "valuenum"]
    labs = [(i, 1 + i % 3, 5 + i % 2, T0 + dt.timedelta(hours=i), float(i)) for i in range(30)]
    landing = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    for k, chunk in enumerate((labs[:10], labs[10:20])):
        land(raw(spark, "labevents", chunk, cols), landing, f"p{k}")
    sj.start_lab_event_counts(spark, arrivals(landing), out, ckpt, max_files_per_trigger=1)
    before = {(r.subject_id, r.itemid): tuple(r) for r in sj.read_lab_event_counts(spark, out).collect()}
    covered = keyed_table.compact(spark, out, ["subject_id", "itemid"])
    assert covered == keyed_table.latest_compaction(spark, out)
    assert keyed_table.compact(spark, out, ["subject_id", "itemid"]) is None
    assert {(r.subject_id, r.itemid): tuple(r)
            for r in sj.read_lab_event_counts(spark, out).collect()} == before
    land(raw(spark, "labevents", labs[20:], cols), landing, "p2")
    sj.start_lab_event_counts(spark, arrivals(landing), out, ckpt, max_files_per_trigger=1)
    got = {(r.subject_id, r.itemid): (r.events, r.valuenum_sum)
           for r in sj.read_lab_event_counts(spark, out).collect()}
    want = {}
    for _, s, i, _, v in labs:
        e, t = want.get((s, i), (0, 0.0))
        want[(s, i)] = (e + 1, t + v)
    assert got == want


def test_labs_after_orders_in_any_cut_and_order(spark, workdir):
    rows = {"prescriptions": [(k, 1 + k % 2, f"d{k}", T0 + dt.timedelta(days=k)) for k in range(12)],
            "labevents": [(k, 1 + k % 2, 7, T0 + dt.timedelta(hours=11 * k), float(k)) for k in range(40)]}
    columns = {"prescriptions": ["row_id", "subject_id", "drug", "startdate"],
               "labevents": ["row_id", "subject_id", "itemid", "charttime", "valuenum"]}
    out, folders = os.path.join(workdir, "pairs"), {name: os.path.join(workdir, name) for name in rows}

    def deliver(name, part, label):
        land(raw(spark, name, part, columns[name]), folders[name], label)

    def catch_up():
        sj.start_labs_after_orders(spark, arrivals(folders["prescriptions"]), arrivals(folders["labevents"]), out,
                                   os.path.join(workdir, "checkpoint"), max_files_per_trigger=1)

    # Results come before their orders first, and after them later; each start resumes the last one.
    deliver("labevents", rows["labevents"][:25], "a")
    deliver("prescriptions", rows["prescriptions"][6:], "a")
    catch_up()
    deliver("prescriptions", rows["prescriptions"][:6], "b")
    deliver("labevents", rows["labevents"][25:], "b")
    catch_up()
    catch_up()
    expected = sorted((o[0], l[0]) for o in rows["prescriptions"] for l in rows["labevents"]
                      if o[1] == l[1] and o[3] <= l[3] < o[3] + dt.timedelta(hours=48))
    assert sorted((r.order_row_id, r.lab_row_id) for r in spark.read.parquet(out).collect()) == expected


def test_orders_wait_only_on_days_they_can_meet_results(spark, workdir):
    def hours(n, short=0):
        return T0 + dt.timedelta(hours=n, microseconds=-short)

    orders = [(1, 1, "a", T0), (2, 1, None, T0), (3, 1, "b", hours(5)), (4, None, "a", T0), (5, 1, "a", None)]
    labs = [(1, 1, 7, T0), (2, 1, 7, hours(48, short=1)), (3, 1, None, hours(48)), (4, 1, 7, hours(53, short=1)), (5, 1, 7, hours(53)),
            (6, None, 7, T0), (7, 1, 7, None), (8, 2, 7, T0)]
    land(raw(spark, "prescriptions", orders, ["row_id", "subject_id", "drug", "startdate"]), workdir, "orders")
    land(raw(spark, "labevents", labs, ["row_id", "subject_id", "itemid", "charttime"]), workdir, "labs")
    out = os.path.join(workdir, "pairs")
    query = sj.start_labs_after_orders(spark, os.path.join(workdir, "orders"), os.path.join(workdir, "labs"), out,
                                       os.path.join(workdir, "checkpoint"))
    assert sorted((r.order_row_id, r.lab_row_id) for r in spark.read.parquet(out).collect()) == [
        (1, 1), (1, 2), (2, 1), (2, 2), (3, 2), (3, 3), (3, 4)]
    # Two days for each order from midnight, three for the other, and the six results with patient and time.
    assert query.recentProgress[0]["stateOperators"][0]["numRowsUpdated"] == 2 + 2 + 3 + 6


def test_state_settings_of_the_user_win(spark):
    session = spark.newSession()
    sj.prefer_rocksdb_state(session)
    assert session.conf.get(sj.STATE_STORE_KEY) == sj.ROCKSDB_STATE_STORE and session.conf.get(sj.STATE_ROW_COUNT_KEY) == "false"
    session.conf.set(sj.STATE_ROW_COUNT_KEY, "true")
    sj.prefer_rocksdb_state(session)
    assert session.conf.get(sj.STATE_ROW_COUNT_KEY) == "true"


def test_feature_table_follows_corrections_and_new_maxima(spark, workdir):
    def batch(number, labs=(), orders=(), corrections=()):
        return feature_table.apply_batch(
            spark, workdir, number, raw(spark, "labevents", labs, ["row_id", "subject_id", "itemid", "valuenum", "valueuom"]),
            raw(spark, "prescriptions", orders, ["row_id", "subject_id", "drug", "form_val_disp", "form_unit_disp"]),
            raw(spark, "dose_corrections", corrections, ["row_id", "featurevalue", "noted_at"]))

    def features():
        return {(r.subject_id, r.feature): round(r.value, 9) for r in feature_table.read_features(spark, workdir).collect()}

    feature_table.create(spark, workdir)
    assert features() == {}
    first = dict(labs=[(1, 1, 7, 5.0, "mg"), (2, 1, 7, 10.0, "MG "), (3, 2, 8, 1.0, None)],
                 orders=[(1, 1, "a", "2", "tab"), (2, 1, "a", "4", "tab"), (3, 2, "b", "3", None)], corrections=[(9, 0.5, T0)])
    assert batch(0, **first)
    assert features() == {(1, "lab:7"): 1.5, (1, "rx:a"): 1.5, (2, "rx:b"): 3.0}
    # A correction withdraws a dose, an order meets its earlier correction, and new maxima rescale old values.
    assert batch(1, labs=[(4, 3, 7, 20.0, "mg")], orders=[(9, 3, "a", "8", "tab")], corrections=[(1, 0.1, T0 + dt.timedelta(days=2))])
    later = {(1, "lab:7"): 0.75, (1, "rx:a"): 0.6, (2, "rx:b"): 3.0, (3, "lab:7"): 1.0, (3, "rx:a"): 0.5}
    assert features() == later
    # A batch delivered again and a correction older than the one that holds change nothing.
    assert not batch(0, **first) and batch(2, corrections=[(1, 0.9, T0 + dt.timedelta(days=1))])
    assert features() == later
