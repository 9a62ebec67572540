"""Randomized checks against plain-Python versions of the same rules.

The generated stays, codes and amounts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st_

from cohortflow.functions import columns as c
from cohortflow.operators import stays


def python_plain_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return float(t)
    return None


def python_truncated(text):
    if python_plain_number(text) is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    p = t.find(".")
    kept = t[p:p + 3] if p >= 0 else t[:2]
    return None if kept == "." else float(kept)


@settings(max_examples=5, deadline=None)
@given(st_.lists(st_.one_of(st_.none(), st_.text(alphabet="0123456789.+- ,$d\t", max_size=8)),
                 min_size=50, max_size=200))
def test_number_readers_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.orderBy("i").select(c.plain_number("t").alias("a"),
                                  c.truncated_number("t").alias("b")).collect()
    assert [r.a for r in rows] == [python_plain_number(t) for t in texts]
    assert [r.b for r in rows] == [python_truncated(t) for t in texts]


def random_tables(spark, rng):
    subjects = list(range(1, 8))
    stays_ = list(range(100, 112))
    cohort = [(i, rng.choice(subjects)) for i in range(12)]
    win = [(i, rng.choice(subjects + [None]), rng.choice(stays_ + [None])) for i in range(20)]
    codes = ["78552", "99591", "99592", "4019", None]
    dx = [(i, rng.choice(stays_ + [None]), rng.choice(codes)) for i in range(30)]
    proc = [(i, rng.choice(subjects + [None]), rng.choice(stays_ + [None]),
             rng.choice(["3893", "9904", None])) for i in range(40)]
    return (
        spark.createDataFrame(cohort, "row_id long, subject_id long"),
        spark.createDataFrame(win, "row_id long, subject_id long, hadm_id long"),
        spark.createDataFrame(dx, "row_id long, hadm_id long, icd9_code string"),
        spark.createDataFrame(proc, "row_id long, subject_id long, hadm_id long, icd9_code string"),
        (cohort, win, dx, proc),
    )


def brute(raw, fan_out):
    cohort, win, dx, proc = raw
    out = Counter()
    for _, cs in cohort:
        for _, ws, wh in win:
            if ws is None or ws != cs or wh is None:
                continue
            n = sum(1 for _, h, code in dx if h == wh and code in ("78552", "99591", "99592"))
            if not fan_out:
                n = min(n, 1)
            for _, ps, ph, pc in proc:
                if ph == wh:
                    out[(ps, pc)] += n
    return {k: v for k, v in out.items() if v}


def test_fan_out_counts_match_brute_force(spark):
    rng = random.Random(7)
    for _ in range(3):
        cohort, win, dx, proc, raw = random_tables(spark, rng)
        for fan_out in (True, False):
            got = {(r.subject_id, r.icd9_code): r.featurecount for r in
                   stays.cohort_procedure_counts(cohort, win, dx, proc, fan_out=fan_out).collect()}
            assert got == brute(raw, fan_out)
