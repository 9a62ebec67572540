"""Common treatment paths: drugs that many patients start one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.ordering import checked_broadcast
from cohortflow.session import stored

MOST_BROADCAST_PATHS = 100_000


def drug_starts(orders: DataFrame) -> DataFrame:
    """``subject_id, drug, days``: the sorted days on which a patient starts a drug."""
    days = orders.where("subject_id is not null and drug is not null and startdate is not null") \
        .select("subject_id", "drug", F.to_date("startdate").alias("day")).distinct()
    return days.groupBy("subject_id", "drug").agg(F.sort_array(F.collect_list("day")).alias("days"))


def frequent_drug_sequences(orders: DataFrame, percent: int = 10, least: int = 2) -> DataFrame:
    """Every sequence of drug starts that at least ``percent`` of the treated patients follow: ``drugs, patients``.

    A patient follows a sequence who starts its drugs on days one after
    another, whatever is started in between. Sequences grow by one drug a
    round. For each patient and sequence only the earliest day of its last
    drug is kept, since whatever can follow a later one can follow it too. A
    sequence that too few patients follow is never grown, as no longer one can
    have more.
    """
    starts = stored(drug_starts(orders))
    treated = starts.select("subject_id").distinct().count()
    enough = lambda rows: rows.where((100 * F.col("patients") >= percent * treated) & (F.col("patients") >= least))

    def common(reached: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The frequent sequences among those reached, and where their patients stand."""
        frequent = stored(enough(reached.groupBy("drugs").agg(F.count(F.lit(1)).alias("patients"))))
        small, _ = checked_broadcast(frequent.select("drugs"), MOST_BROADCAST_PATHS, already_stored=True)
        return frequent, stored(reached.join(small, "drugs", "left_semi"))

    first = starts.select("subject_id", F.array("drug").alias("drugs"), F.col("days")[0].alias("day"))
    found, reached = common(first)
    single, _ = checked_broadcast(found.select(F.col("drugs")[0].alias("drug")), MOST_BROADCAST_PATHS)
    starts = stored(starts.join(single, "drug", "left_semi"))
    all_found = [found]
    while not all_found[-1].isEmpty():
        later = F.array_min(F.filter("days", lambda day: day > F.col("day")))
        # Both sides grow with the patients, so neither is sent to every task.
        longer = reached.join(starts.hint("merge"), "subject_id").select("subject_id", F.array_append("drugs", F.col("drug")).alias("drugs"), later.alias("day")) \
            .where("day is not null")
        found, reached = common(longer)
        all_found.append(found)
    return reduce(DataFrame.union, all_found)
