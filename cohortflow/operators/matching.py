"""Comparable controls: each case gets the free control nearest in age, closest pairs first.

The result is that of going through all pairs by age gap, then by row ids,
and matching each pair whose two members are still free. Whom somebody gets
depends on the people near in age only. So ages are cut into spans that are
matched side by side, and whoever could still get somebody of another span
waits for the next round. Its spans are longer and end elsewhere, so a few
rounds settle everybody, however many people there are.
"""

from __future__ import annotations

from functools import reduce
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import SEPSIS_CODES
from cohortflow.operators.cohort import first_admissions_all, sepsis_diagnoses
from cohortflow.session import stored

MOST_DAYS = 365


def sepsis_and_others(cohort: DataFrame, patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame, codes=SEPSIS_CODES) -> DataFrame:
    """Cohort rows with any diagnosis: ``row_id, subject_id, is_case, sex, age``.

    Cases have a sepsis diagnosis in some stay. ``age`` is in days at the
    first stay.
    """
    diagnosed = sepsis_diagnoses(diagnoses, codes).select("hadm_id", F.lit(True).alias("is_case")).union(
        sepsis_diagnoses(diagnoses, codes, negate=True).select("hadm_id", F.lit(False))).groupBy("hadm_id").agg(F.max("is_case").alias("is_case"))
    kinds = admissions.select("subject_id", "hadm_id").join(diagnosed, "hadm_id").groupBy("subject_id").agg(F.max("is_case").alias("is_case"))
    return cohort.drop("first_admittime").join(kinds, "subject_id").join(first_admissions_all(admissions), "subject_id", "left").select(
        "row_id", "subject_id", "is_case", F.col("gender_indicator").alias("sex"), F.datediff("first_admittime", "dob").alias("age"))


def closest_pairs(age: np.ndarray, row: np.ndarray, is_case: np.ndarray, most_days: int,
                  younger: int | None = None, older: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match people of one sex: the places of cases, of their controls, and of people left open.

    ``younger`` and ``older`` are the nearest days of age at which there may be
    others, who are not given. People are left open if those could change whom
    they get.
    """
    order = np.lexsort((row, ~is_case, age))
    youngest = int(age[order[0]])
    day, case = age[order].astype(np.int64) - youngest, is_case[order]
    cases, controls = (np.bincount(day[of], minlength=day[-1] + 1) for of in (case, ~case))
    # People of the same age are matched by rank, which leaves only cases or only controls on each day.
    before = np.cumsum(cases + controls) - cases - controls
    rank = np.arange(len(day)) - before[day] - np.where(case, 0, cases[day])
    paired = rank < np.minimum(cases, controls)[day]
    matched = [*zip(order[paired & case].tolist(), order[paired & ~case].tolist())]
    rest, kind = order[~paired], np.sign(cases - controls)
    end = np.cumsum(np.abs(cases - controls))
    at = end - np.abs(cases - controls)
    lowest = lambda d: row[rest[at[d]]]

    unsure = np.zeros(len(kind), bool)
    for gap in range(1, most_days + 1):
        if younger is not None:
            unsure[:max(0, younger + gap + 1 - youngest)] = True
        if older is not None:
            unsure[max(0, older - gap - youngest):] = True
        near = np.flatnonzero(kind[:-gap] * kind[gap:] < 0)
        near = near[~(unsure[near] & unsure[near + gap])]
        if not len(near):
            continue
        # Days that follow each other at this gap, cases and controls by turns, are matched together.
        near = near[np.lexsort((near, near % gap))]
        for chain in np.split(near, np.flatnonzero(np.diff(near) != gap) + 1):
            days = [*chain.tolist(), int(chain[-1]) + gap]
            if unsure[days].any():
                unsure[days] = True
                continue
            waiting = [(lowest(d), k) for k, d in enumerate(days) if kind[d] > 0]
            heapify(waiting)
            while waiting:
                k = waiting[0][1]
                own, others = days[k], [d for d in days[max(0, k - 1):k + 2] if kind[d] < 0]
                if others:
                    other = min(others, key=lowest)
                    matched.append((rest[at[own]], rest[at[other]]))
                    for d in (own, other):
                        at[d] += 1
                        kind[d] *= at[d] < end[d]
                if others and kind[own]:
                    heapreplace(waiting, (lowest(own), k))
                else:
                    heappop(waiting)
    pairs = np.array(matched, np.int64).reshape(-1, 2)
    left = np.arange(len(rest)) >= np.repeat(at, np.abs(cases - controls))
    return pairs[:, 0], pairs[:, 1], rest[left & np.repeat(unsure, np.abs(cases - controls))]


def matched_round(free: DataFrame, most_days: int, span: int, youngest: int, oldest: int) -> DataFrame:
    """Cases with their ``control_row`` and ``age_gap_days``, and with nulls there the people left open.

    Ages are cut into spans of ``span`` days. All lie between ``youngest`` and ``oldest``.
    """
    def match(key: tuple[pa.Scalar, ...], people: pa.Table) -> pa.Table:
        start = key[1].as_py() * span - span // 2
        age, row, is_case = (people[c].to_numpy() for c in ("age", "row_id", "is_case"))
        case, control, left = closest_pairs(age, row, is_case, most_days, start - 1 if start > youngest else None,
                                            start + span if start + span <= oldest else None)
        return people.select(["row_id", "is_case", "sex", "age"]).take(pa.array(np.concatenate([case, left]))) \
            .append_column("control_row", pa.chunked_array([row[control], pa.nulls(len(left), pa.int64())])) \
            .append_column("age_gap_days", pa.chunked_array([np.abs(age[case] - age[control]), pa.nulls(len(left), pa.int32())]))

    people = free.select("row_id", "is_case", F.col("sex").cast("int").alias("sex"), "age", F.floor((F.col("age") + span // 2) / span).alias("span"))
    return people.groupBy("sex", "span").applyInArrow(match, "row_id long, is_case boolean, sex int, age int, control_row long, age_gap_days int")


def matched_controls(people: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """One row per case: ``row_id, subject_id, control_row_id, control_subject_id, age_gap_days``.

    ``people`` comes from :func:`sepsis_and_others`. Case and control have the
    same known sex and differ by at most ``most_days`` in age. The last three
    columns are null for a case that gets no control; no control is used twice.
    """
    people = stored(people)
    free = people.where("sex is not null and age is not null")
    youngest, oldest = free.agg(F.min("age"), F.max("age")).first()
    span, rounds = 12 * (most_days + 1), []
    while not rounds or not free.where("is_case").isEmpty():
        found = stored(matched_round(free, most_days, span, youngest, oldest))
        rounds.append(found.where("control_row is not null").select(F.col("row_id").alias("case_row"), "control_row", "age_gap_days"))
        free = found.where("control_row is null")
        span *= 4
    pairs = reduce(DataFrame.union, rounds)
    controls = people.select(F.col("row_id").alias("control_row"), F.col("subject_id").alias("control_subject_id"))
    return people.where("is_case").join(pairs.join(controls, "control_row"), F.col("row_id") == F.col("case_row"), "left").select(
        "row_id", "subject_id", F.col("control_row").alias("control_row_id"), "control_subject_id", "age_gap_days")
