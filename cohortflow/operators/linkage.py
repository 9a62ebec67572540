"""Patients registered under several ids, found by comparing what their records agree on.

Two records are compared if they share the birth date or the death date and
a few other facts, or if the birth date has day and month exchanged. How often two
people agree in a field by chance is counted, so a value that many share weighs
little. How often the records of one person agree, and how many such pairs
there are, is learned by expectation maximisation. That needs only the number
of pairs for each pattern of agreement, whatever the number of patients.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import gender_indicator, parse_date_text
from cohortflow.session import stored

#: Facts of a stay that hardly change in a life.
STAY_FIELDS = ("ethnicity", "language", "religion")
FIELDS = ("born", "died", "sex", *STAY_FIELDS)
#: Values that say nothing, in lower case.
UNKNOWN = ("", "unknown", "not specified", "unobtainable", "unknown/not specified", "unable to obtain", "patient declined to answer")
ROUNDS = 200


def person_records(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """One row per ``subject_id`` with its ``FIELDS``; null where a fact is missing.

    Of several values the most frequent counts, the last in order on a tie.
    """
    def told(name: str):
        text = F.lower(F.trim(name))
        return F.when(~text.isin(*UNKNOWN), text)

    stays = [admissions.where("subject_id is not null").groupBy("subject_id", told(name).alias(name)).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col(name).isNotNull()).groupBy("subject_id").agg(F.max(F.struct("n", name))[name].alias(name)) for name in STAY_FIELDS]
    people = patients.where("subject_id is not null").groupBy("subject_id").agg(
        F.max(F.to_date("dob")).alias("born"), F.max(F.to_date(parse_date_text("dod"))).alias("died"), F.max(gender_indicator("gender")).alias("sex"))
    return reduce(lambda a, b: a.join(b, "subject_id", "left"), stays, people)


def compared_pairs(people: DataFrame) -> DataFrame:
    """Pairs ``subject_a < subject_b`` worth comparing, and whether they agree in each field.

    0: they differ, 1: they agree, -1: unknown. ``born`` has the grade 2 for
    the same date and 1 for day and month exchanged. The keys that bring two
    records together are a date and another fact, so one date that many share,
    such as a default, is dealt into smaller groups.
    """
    exchanged = F.try_to_date(F.date_format("born", "yyyy-dd-MM"))
    rest = F.concat_ws("|", F.coalesce(F.col("sex").cast("string"), F.lit("?")), F.coalesce("ethnicity", F.lit("?")))
    key = lambda kind, *parts: F.when(F.col(parts[0]).isNotNull() if isinstance(parts[0], str) else parts[0].isNotNull(),
                                      F.concat_ws("|", F.lit(kind), *[F.col(p).cast("string") if isinstance(p, str) else p for p in parts]))
    first = F.least("born", exchanged).cast("string")
    keys = F.array_compact(F.array(key("born", first, rest), key("both", "born", F.coalesce(F.col("died").cast("string"), F.lit("?")), F.coalesce("religion", F.lit("?"))),
                                   key("died", "died", rest)))
    keyed = stored(people.withColumn("keys", keys)).select("*", F.explode("keys").alias("key"))
    one = keyed.select("key", F.col("subject_id").alias("subject_a"), F.struct("keys", *FIELDS).alias("a"))
    other = keyed.select("key", F.col("subject_id").alias("subject_b"), F.struct("keys", *FIELDS).alias("b"))
    # A pair with several keys in common is taken at the first.
    pairs = one.join(other, "key").where("subject_a < subject_b") \
        .where(F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("key"))
    same = {name: F.coalesce((F.col(f"a.{name}") == F.col(f"b.{name}")).cast("int"), F.lit(-1)) for name in FIELDS}
    turned = F.date_format("a.born", "yyyy-dd-MM") == F.date_format("b.born", "yyyy-MM-dd")
    same["born"] = F.when(same["born"] == 1, 2).when(turned, 1).otherwise(same["born"])
    return pairs.select("subject_a", "subject_b", *[value.cast("int").alias(name) for name, value in same.items()])


def agreement_by_chance(people: DataFrame) -> tuple[float, np.ndarray]:
    """The number of all pairs of records, and for each field how often two of them agree by chance.

    Column 1 holds the chance of grade 1, column 2 that of grade 2, and column
    0 the rest.
    """
    n, found = people.count(), np.zeros((len(FIELDS), 3))
    for k, name in enumerate(FIELDS):
        sizes = people.where(F.col(name).isNotNull()).groupBy(name).count()
        known, pairs = sizes.agg(F.sum("count"), F.sum(F.col("count").cast("double") * (F.col("count") - 1))).first()
        found[k, 1] = min(0.999, max(pairs or 0.0, 1.0) / max(1.0, (known or 0) * ((known or 0) - 1.0)))
    born = FIELDS.index("born")
    found[born, 2], found[born, 1] = found[born, 1], found[born, 1] * 12 / 31  # only days up to 12 can be exchanged
    found[:, 0] = 1 - found.sum(axis=1)
    return n * (n - 1) / 2, found


def learned_chances(patterns: np.ndarray, counts: np.ndarray, all_pairs: float, by_chance: np.ndarray) -> np.ndarray:
    """For each pattern of agreement (a row), the chance that its pairs are one person.

    Fields are taken to agree independently, given whether it is one person,
    and unknown fields say nothing. Learned are the share of such pairs among
    all, and how often the records of one person agree.
    """
    known = patterns >= 0
    grade = np.where(known, patterns, 0)
    places = np.arange(patterns.shape[1])
    log = lambda chances: (np.log(chances[places, grade]) * known).sum(axis=1)
    one_person = np.tile([0.1, 0.9, 0.9], (patterns.shape[1], 1))
    share = 0.5 * counts.sum() / all_pairs
    for _ in range(ROUNDS):
        odds = np.log(share / (1 - share)) + log(one_person) - log(by_chance)
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        weight = counts * chance
        share = min(0.5, max(weight.sum(), 1e-6) / all_pairs)
        for k in places:
            totals = np.bincount(grade[:, k], weight * known[:, k], minlength=3) + [0.05, 0.5, 0.5]
            one_person[k] = totals / totals.sum()
    return chance


def same_person_links(people: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of patient ids that are one person with a chance of at least ``least``.

    Returns ``subject_a, subject_b, chance`` with ``subject_a < subject_b``. Take
    only the surest links before histories are joined for good: at 0.9 hardly
    any is wrong, but many are missed. ``people`` comes from :func:`person_records`.
    """
    people = stored(people)
    pairs = stored(compared_pairs(people))
    seen = pairs.groupBy(*FIELDS).count().toPandas()  # at most 4 * 3 ** 5 patterns
    if seen.empty:
        return pairs.select("subject_a", "subject_b", F.lit(None).cast("double").alias("chance"))
    seen["chance"] = learned_chances(seen[list(FIELDS)].to_numpy(), seen["count"].to_numpy(float), *agreement_by_chance(people))
    chances = people.sparkSession.createDataFrame(seen[[*FIELDS, "chance"]])
    return pairs.join(F.broadcast(chances), list(FIELDS)).where(F.col("chance") >= least).select("subject_a", "subject_b", "chance")
