"""Shared DuckDB SQL fragments for the reference SQL of each job.

The reference SQL states each job's result directly, as joins over the raw
tables (views named after the tables), without the pre-aggregation the Spark
jobs use. Tests run it in DuckDB and compare it with the Spark result.
``cte(...)`` assembles a ``WITH`` clause from the named fragments in order.
"""

from __future__ import annotations

SEPSIS_SQL = "('78552', '99591', '99592')"

STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
PLAIN_NUMBER = "regexp_full_match(" + STRIP + ", '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')"
DATE_TEXT = ("CASE WHEN regexp_full_match({0}, "
             "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
             "THEN TRY_CAST({0} AS TIMESTAMP) END")
INT_TEXT = ("CASE WHEN regexp_full_match(" + STRIP + ", '[+-]?[0-9]+') "
            "THEN TRY_CAST(" + STRIP + " AS BIGINT) END")


def strip(col: str) -> str:
    return STRIP.format(col)


def plain_number(col: str) -> str:
    return f"CASE WHEN {PLAIN_NUMBER.format(col)} THEN CAST({strip(col)} AS DOUBLE) END"


def legacy_number(col: str) -> str:
    t = strip(col)
    kept = (f"CASE WHEN instr({t}, '.') > 0 THEN substring({t}, instr({t}, '.'), 3) "
            f"ELSE substring({t}, 1, 2) END")
    return f"CASE WHEN {PLAIN_NUMBER.format(col)} THEN TRY_CAST(NULLIF({kept}, '.') AS DOUBLE) END"


def date_text(col: str) -> str:
    return DATE_TEXT.format(col)


def int_text(col: str) -> str:
    return INT_TEXT.format(col)


def stay_id(col: str) -> str:
    return f"CASE WHEN CAST(({int_text(col)}) AS VARCHAR) = {strip(col)} THEN {int_text(col)} END"


FRAGMENTS: dict[str, str] = {
    "lastchart": """
        SELECT subject_id, max(charttime) AS last_charttime FROM chartevents
        WHERE subject_id IS NOT NULL AND charttime IS NOT NULL GROUP BY subject_id""",
    "idx": f"""
        SELECT p.*, CASE WHEN p.expire_flag = 0 THEN lc.last_charttime
                         WHEN p.expire_flag = 1 THEN ({date_text('p.dod')}) - INTERVAL 30 DAY
                    END AS index_date
        FROM patients p LEFT JOIN lastchart lc ON lc.subject_id = p.subject_id""",
    "win": """
        SELECT a.* FROM admissions a WHERE EXISTS (
            SELECT 1 FROM idx p WHERE p.subject_id = a.subject_id AND p.index_date IS NOT NULL
              AND a.admittime >= p.index_date - INTERVAL 2000 DAY
              AND a.admittime <= p.index_date)""",
    "firstadm": """
        SELECT subject_id, min(admittime) AS first_admittime FROM admissions
        WHERE subject_id IS NOT NULL AND admittime IS NOT NULL GROUP BY subject_id""",
    "aged": """
        SELECT p.*, f.first_admittime AS first_admittime_all,
               round(date_diff('day', CAST(p.dob AS DATE), CAST(f.first_admittime AS DATE))
                     / 365.242, 2) AS age
        FROM idx p LEFT JOIN firstadm f ON f.subject_id = p.subject_id""",
    "banded0": """
        SELECT *, CASE WHEN first_admittime_all IS NULL THEN NULL
                       WHEN age > 89 THEN '>89'
                       WHEN age >= 60 AND age <= 89 THEN '60-89'
                       WHEN age >= 40 AND age < 60 THEN '40-60'
                       WHEN age >= 26 AND age < 40 THEN '26-40'
                       WHEN age >= 14 AND age < 26 THEN '15-26'
                       WHEN age <= 1 THEN 'neonate'
                       ELSE 'middle' END AS age_group
        FROM aged""",
    "banded": """
        SELECT *, CAST(CASE age_group WHEN '>89' THEN 6 WHEN '60-89' THEN 5 WHEN '40-60' THEN 4
                       WHEN '26-40' THEN 3 WHEN '15-26' THEN 2 WHEN 'neonate' THEN 1
                       ELSE 0 END AS INTEGER) AS age_group_indicator
        FROM banded0""",
    "cohort": """
        SELECT b.row_id, b.subject_id, b.gender, b.dob, b.expire_flag, fw.first_admittime,
               b.age_group, b.age_group_indicator, b.index_date,
               CAST(CASE lower(rtrim(b.gender)) WHEN 'm' THEN 1 WHEN 'f' THEN 0 END AS INTEGER)
                 AS gender_indicator
        FROM banded b LEFT JOIN (
            SELECT subject_id, min(admittime) AS first_admittime FROM win
            WHERE subject_id IS NOT NULL GROUP BY subject_id) fw ON fw.subject_id = b.subject_id
        WHERE b.age_group IS NOT NULL AND b.age_group <> 'neonate'""",
    "pextract": """
        SELECT subject_id, trim(gender) AS gender, gender_indicator, expire_flag,
               age_group_indicator FROM cohort""",
    "sepsisdx": f"""
        SELECT * FROM diagnoses_icd WHERE icd9_code IN {SEPSIS_SQL}""",
    "proccounts": """
        SELECT pr.subject_id, pr.icd9_code, count(*) AS featurecount
        FROM cohort c JOIN win a ON a.subject_id = c.subject_id
        JOIN sepsisdx d ON d.hadm_id = a.hadm_id
        JOIN procedures_icd pr ON pr.hadm_id = a.hadm_id
        GROUP BY pr.subject_id, pr.icd9_code""",
    "rxdose": f"""
        SELECT *, {plain_number('form_val_disp')} AS dose,
               lower(rtrim(form_unit_disp)) AS unit FROM prescriptions""",
    "rxmax": """
        SELECT unit, max(dose) AS max_dose FROM rxdose WHERE dose IS NOT NULL GROUP BY unit""",
    "timedrx": """
        SELECT r.row_id, r.subject_id, r.hadm_id, r.drug, r.startdate,
               CASE WHEN r.unit IS NOT NULL AND m.max_dose > 0 THEN r.dose / m.max_dose
                    ELSE r.dose END AS featurevalue
        FROM rxdose r LEFT JOIN rxmax m ON m.unit = r.unit WHERE r.dose IS NOT NULL""",
    "nrx": "SELECT row_id, subject_id, hadm_id, drug, featurevalue FROM timedrx",
    "labmax": """
        SELECT lower(rtrim(valueuom)) AS unit, max(valuenum) AS max_value FROM labevents
        WHERE valuenum IS NOT NULL GROUP BY 1""",
    "timedlabs": """
        SELECT l.row_id, l.subject_id, l.hadm_id, l.itemid, l.valuenum, l.charttime,
               CASE WHEN l.valuenum IS NOT NULL AND l.valueuom IS NOT NULL AND m.max_value > 0
                    THEN l.valuenum / m.max_value END AS featurevalue
        FROM labevents l LEFT JOIN labmax m ON m.unit = lower(rtrim(l.valueuom))""",
    "nlabs": "SELECT row_id, subject_id, hadm_id, itemid, valuenum, featurevalue FROM timedlabs",
    "labx": """
        SELECT row_id, subject_id, itemid, featurevalue FROM nlabs WHERE featurevalue IS NOT NULL""",
    "demo": """
        SELECT subject_id, 'demo:' || """ + STRIP.format("gender") + """ AS feature, CAST(gender_indicator AS DOUBLE) AS value
        FROM pextract WHERE gender_indicator IS NOT NULL
        UNION ALL
        SELECT subject_id, 'demo:age_group', CAST(age_group_indicator AS DOUBLE) FROM pextract
        WHERE age_group_indicator IS NOT NULL""",
    "merged": """
        SELECT subject_id, feature, sum(value) AS value FROM (
            SELECT subject_id, 'lab:' || CAST(itemid AS VARCHAR) AS feature, featurevalue AS value
            FROM labx WHERE itemid IS NOT NULL
            UNION ALL
            SELECT subject_id, 'rx:' || drug, featurevalue FROM nrx WHERE drug IS NOT NULL
            UNION ALL
            SELECT subject_id, 'proc:' || icd9_code, CAST(featurecount AS DOUBLE) FROM proccounts
            WHERE icd9_code IS NOT NULL
            UNION ALL
            SELECT subject_id, feature, value FROM demo) t
        WHERE subject_id IS NOT NULL GROUP BY subject_id, feature""",
    "vocab": """
        SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS feature_id
        FROM (SELECT DISTINCT feature FROM merged)""",
    "fpatients": """
        SELECT DISTINCT subject_id FROM merged""",
    "dense": """
        SELECT p.subject_id, v.feature_id, coalesce(m.value, 0.0) AS x
        FROM fpatients p CROSS JOIN vocab v
        LEFT JOIN merged m ON m.subject_id = p.subject_id AND m.feature = v.feature""",
    "fstats": """
        SELECT feature_id, avg(x) AS mean, stddev_samp(x) AS sd FROM dense GROUP BY feature_id""",
    "stdz": """
        SELECT d.subject_id,
               list(CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0.0 ELSE (d.x - s.mean) / s.sd END
                    ORDER BY d.feature_id) AS values
        FROM dense d JOIN fstats s ON s.feature_id = d.feature_id
        GROUP BY d.subject_id""",
    "labelled": """
        SELECT s.subject_id, CAST(x.expire_flag AS DOUBLE) AS label, s.values AS features
        FROM stdz s JOIN pextract x ON x.subject_id = s.subject_id
        WHERE x.expire_flag IN (0, 1)""",
    "rule": """
        SELECT CAST(expire_flag AS DOUBLE) AS label, age_group_indicator / 6.0 AS score,
               CASE WHEN age_group_indicator >= 5 THEN 1.0 ELSE 0.0 END AS prediction
        FROM pextract WHERE expire_flag IN (0, 1)""",
}

# Fragments each one reads, so ``cte`` can pull in what a query needs.
DEPENDS: dict[str, tuple[str, ...]] = {
    "idx": ("lastchart",),
    "win": ("idx",),
    "aged": ("idx", "firstadm"),
    "banded0": ("aged",),
    "banded": ("banded0",),
    "cohort": ("banded", "win"),
    "pextract": ("cohort",),
    "proccounts": ("cohort", "win", "sepsisdx"),
    "rxmax": ("rxdose",),
    "timedrx": ("rxdose", "rxmax"),
    "nrx": ("timedrx",),
    "timedlabs": ("labmax",),
    "nlabs": ("timedlabs",),
    "labx": ("nlabs",),
    "demo": ("pextract",),
    "merged": ("labx", "nrx", "proccounts", "demo"),
    "vocab": ("merged",),
    "fpatients": ("merged",),
    "dense": ("fpatients", "vocab", "merged"),
    "fstats": ("dense",),
    "stdz": ("dense", "fstats"),
    "labelled": ("stdz", "pextract"),
    "rule": ("pextract",),
}


def cte(*names: str) -> str:
    """A ``WITH`` clause holding ``names`` and everything they read, in order."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in DEPENDS.get(n, ()):
            visit(d)
        order.append(n)

    for n in names:
        visit(n)
    return "WITH " + ",\n".join(f"{n} AS ({FRAGMENTS[n]})" for n in order) + "\n"
