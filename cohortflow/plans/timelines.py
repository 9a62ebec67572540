"""Jobs on the course of treatment: what was known, given and taken together, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import activity as ac
from cohortflow.operators import linkage as li
from cohortflow.operators import matching as ma
from cohortflow.operators import sequences as se
from cohortflow.operators import survival as su
from cohortflow.operators import timelines as ti
from cohortflow.plans import sql_common as sq
from cohortflow.plans.context import Clinical
from cohortflow.session import scratch_dir
from cohortflow.sources.files import snapshot_table
from cohortflow.sources.tables import Tables


def lab_values_before_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known when each drug was ordered: the latest earlier result of every lab test."""
    t = Tables(spark, data_dir)
    return ti.lab_values_before_orders(t.prescriptions, t.labevents)


def drug_exposure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken periods in which each patient was on a drug, whatever the number of orders."""
    return ti.drug_exposure_episodes(Tables(spark, data_dir).prescriptions)


def drugs_given_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs that patients take at the same time, to look for interactions."""
    return ti.drugs_given_together(ti.drug_exposure_episodes(Tables(spark, data_dir).prescriptions))


def hourly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regular hourly series for each stay and charted item, the input of time-series models."""
    t = Tables(spark, data_dir)
    return ti.hourly_chart_series(t.admissions, t.chartevents)


def frequent_drug_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive drug starts that at least a tenth of the treated patients went through."""
    return se.frequent_drug_sequences(Tables(spark, data_dir).prescriptions)


def active_patients_by_period_approx(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Patients tested, treated or both in each month and year, estimated from stored daily summaries."""
    t = Tables(spark, data_dir)
    summaries = snapshot_table(ac.daily_summaries(t.labevents, t.prescriptions), path or scratch_dir(spark, "daily_patients"))
    return ac.active_patients(summaries)


def _followed(c: Clinical) -> DataFrame:
    return su.followed_patients(c.cohort, c.tables.patients, c.tables.admissions, c.tables.chartevents)


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of patients still alive after each day since first admission, per age band."""
    return su.survival_curves(_followed(Clinical(spark, data_dir)))


def death_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much gender, age band and sepsis at first admission each raise the risk of death, given the others."""
    c = Clinical(spark, data_dir)
    return su.cox_regression(su.with_covariates(_followed(c), c.tables.admissions, c.tables.diagnoses_icd))


def matched_sepsis_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort patient with sepsis and a comparable one without, none used twice."""
    c = Clinical(spark, data_dir)
    t = c.tables
    return ma.matched_controls(ma.sepsis_and_others(c.cohort, t.patients, t.admissions, t.diagnoses_icd))


def same_person_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids that seem to be one person, and how sure that is."""
    t = Tables(spark, data_dir)
    return li.same_person_links(li.person_records(t.patients, t.admissions))


# Reference SQL (DuckDB): every order and result, and every single day, one by one.

LAB_VALUES_BEFORE_ORDERS_SQL = """
SELECT p.row_id, p.subject_id, p.drug, p.startdate, l.itemid, l.charttime, l.valuenum
FROM prescriptions p JOIN labevents l ON l.subject_id = p.subject_id AND l.charttime < p.startdate
WHERE l.itemid IS NOT NULL AND isfinite(l.valuenum)
QUALIFY row_number() OVER (PARTITION BY p.row_id, l.itemid ORDER BY l.charttime DESC, l.valuenum DESC) = 1"""

TREATED_DAYS_SQL = """
WITH given AS (
    SELECT subject_id, drug, CAST(startdate AS DATE) AS first_day,
           greatest(CAST(startdate AS DATE), coalesce(CAST(enddate AS DATE), CAST(startdate AS DATE))) AS last_day
    FROM prescriptions WHERE startdate IS NOT NULL AND drug IS NOT NULL),
days AS (
    SELECT DISTINCT subject_id, drug, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM given)"""

DRUG_EXPOSURE_EPISODES_SQL = TREATED_DAYS_SQL + """,
islands AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY subject_id, drug ORDER BY day) AS INTEGER) AS island FROM days),
episodes AS (
    SELECT subject_id, drug, min(day) AS start_date, max(day) AS end_date FROM islands GROUP BY subject_id, drug, island)
SELECT e.*, (SELECT count(*) FROM given g WHERE g.subject_id = e.subject_id AND g.drug = e.drug
             AND g.first_day BETWEEN e.start_date AND e.end_date) AS orders
FROM episodes e"""

DRUGS_GIVEN_TOGETHER_SQL = TREATED_DAYS_SQL + """
SELECT a.drug AS drug_a, b.drug AS drug_b, count(DISTINCT a.subject_id) AS patients, count(*) AS shared_days
FROM days a JOIN days b ON b.subject_id = a.subject_id AND b.day = a.day AND a.drug < b.drug
GROUP BY a.drug, b.drug"""


HOURLY_CHART_SERIES_SQL = """
WITH charted AS (
    SELECT a.row_id, a.hadm_id, a.admittime, e.itemid, e.charttime, e.valuenum,
           CAST(ceil(date_diff('microsecond', a.admittime, a.dischtime) / 3.6e9) AS INTEGER) AS hours
    FROM admissions a JOIN chartevents e ON e.hadm_id = a.hadm_id AND e.charttime >= a.admittime AND e.charttime < a.dischtime
    WHERE e.itemid IS NOT NULL AND isfinite(e.valuenum)),
series AS (SELECT DISTINCT row_id, hadm_id, admittime, itemid, hours FROM charted),
entries AS (SELECT *, unnest(range(1, hours + 1)) AS hour FROM series),
latest AS (
    SELECT n.row_id, n.itemid, n.hour, max(struct_pack(at := c.charttime, v := c.valuenum)) AS known
    FROM entries n JOIN charted c ON c.row_id = n.row_id AND c.itemid = n.itemid
         AND c.charttime < n.admittime + to_hours(n.hour) GROUP BY n.row_id, n.itemid, n.hour)
SELECT n.row_id, n.hadm_id, n.itemid, n.hours, list(l.known.v ORDER BY n.hour) AS values
FROM entries n LEFT JOIN latest l ON l.row_id = n.row_id AND l.itemid = n.itemid AND l.hour = n.hour
GROUP BY n.row_id, n.hadm_id, n.itemid, n.hours"""

SURVIVAL_CURVES_SQL = sq.cte("cohort", "firstadm", "lastchart") + f""",
followed AS (
    SELECT c.age_group, c.expire_flag AS died, date_diff('day', CAST(f.first_admittime AS DATE), CAST(
               CASE c.expire_flag WHEN 1 THEN {sq.date_text('p.dod')} WHEN 0 THEN l.last_charttime END AS DATE)) AS length
    FROM cohort c JOIN patients p ON p.row_id = c.row_id JOIN firstadm f ON f.subject_id = c.subject_id
    LEFT JOIN lastchart l ON l.subject_id = c.subject_id),
steps AS (
    SELECT d.age_group, d.length AS day, count(*) AS at_risk, count(*) FILTER (r.died = 1 AND r.length = d.length) AS deaths
    FROM (SELECT DISTINCT age_group, length FROM followed WHERE died = 1 AND length >= 0) d
    JOIN followed r ON r.age_group = d.age_group AND r.length >= d.length AND r.died IN (0, 1)
    GROUP BY d.age_group, d.length)
SELECT s.age_group, CAST(s.day AS INTEGER) AS day, s.at_risk, s.deaths,
       (SELECT product(1 - e.deaths / e.at_risk) FROM steps e WHERE e.age_group = s.age_group AND e.day <= s.day) AS survival
FROM steps s"""
