"""Feature construction: one long tuple table, a vocabulary and patient vectors.

Events become ``(subject_id, feature, value)`` tuples, summed per patient
and feature. Feature families share one name space through prefixes:
``lab:<itemid>``, ``rx:<drug>``, ``proc:<icd9_code>`` and ``demo:...``.
The vocabulary numbers the distinct names in binary order, and each patient
gets a sparse vector as wide as the vocabulary.

The sums are plain ``groupBy().agg(sum)``, which Spark aggregates partially
on the map side, so a patient with very many events ships one partial sum
per feature and task. A patient's vector is collected only after that sum,
so its list is never longer than the vocabulary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.columns import strip_whitespace
from cohortflow.operators.ordering import checked_broadcast, dense_index
from cohortflow.session import scratch_dir

LAB, RX, PROC, DEMO = "lab:", "rx:", "proc:", "demo:"

# Vocabularies with at most this many names (a few tens of MB) are broadcast
# to the tuples; wider ones are joined by a shuffle on the name.
MAX_BROADCAST_VOCABULARY = 500_000


def lab_extract(normalized_labs: DataFrame) -> DataFrame:
    """Lab rows with a normalized value: ``row_id, subject_id, itemid, featurevalue``."""
    return normalized_labs.where(F.col("featurevalue").isNotNull()).select(
        "row_id", "subject_id", "itemid", "featurevalue")


def patient_extract(cohort: DataFrame) -> DataFrame:
    """Cohort rows as the feature job reads them.

    ``subject_id, gender, gender_indicator, expire_flag, age_group_indicator``
    with gender trimmed of surrounding spaces.
    """
    return cohort.select("subject_id", F.trim("gender").alias("gender"), "gender_indicator",
                         "expire_flag", "age_group_indicator")


def lab_features(labs: DataFrame) -> DataFrame:
    """Sum of normalized lab values per patient and test (``subject_id, itemid, value``)."""
    return (labs.where(F.col("subject_id").isNotNull() & F.col("itemid").isNotNull()
                       & F.col("featurevalue").isNotNull())
                .groupBy("subject_id", "itemid").agg(F.sum("featurevalue").alias("value")))


def prescription_features(doses: DataFrame) -> DataFrame:
    """Sum of normalized doses per patient and drug; drug names compare as stored."""
    return (doses.where(F.col("subject_id").isNotNull() & F.col("drug").isNotNull()
                        & F.col("featurevalue").isNotNull())
                 .groupBy("subject_id", "drug").agg(F.sum("featurevalue").alias("value")))


def procedure_features(procedure_counts: DataFrame) -> DataFrame:
    """Summed procedure counts per patient and code, as a double."""
    return (procedure_counts.where(F.col("icd9_code").isNotNull())
            .groupBy("subject_id", "icd9_code")
            .agg(F.sum("featurecount").cast("double").alias("value")))


def _demographic_rows(patients: DataFrame, legacy: bool) -> DataFrame:
    gender_name = F.concat(F.lit(DEMO), strip_whitespace("gender"))
    has_gender = F.col("gender_indicator").isNotNull()
    if legacy:
        # The age tuple shares the gender tuple's name, so the two add up.
        return patients.where(has_gender).select(
            "subject_id", gender_name.alias("feature"),
            (F.col("gender_indicator") + F.col("age_group_indicator")).cast("double").alias("value"))
    pairs = F.array(
        F.when(has_gender, F.struct(gender_name.alias("feature"),
                                    F.col("gender_indicator").cast("double").alias("value"))),
        F.struct(F.lit(DEMO + "age_group").alias("feature"),
                 F.col("age_group_indicator").cast("double").alias("value")),
    )
    return (patients.select("subject_id", F.explode(pairs).alias("t"))
                    .where(F.col("t").isNotNull() & F.col("t.value").isNotNull())
                    .select("subject_id", "t.feature", "t.value"))


def demographic_features(patients: DataFrame, legacy: bool = False) -> DataFrame:
    """Gender and age-band tuples of patient extract rows, summed per name.

    ``demo:<gender>`` holds the gender indicator (so ``F`` is 0) and
    ``demo:age_group`` the age indicator. With ``legacy=True`` the age value
    is added onto the gender tuple instead and no ``demo:age_group`` exists.
    """
    rows = _demographic_rows(patients, legacy).where(F.col("subject_id").isNotNull())
    return rows.groupBy("subject_id", "feature").agg(F.sum("value").alias("value"))


def _named(df: DataFrame, prefix: str, name: Column, value: str) -> DataFrame:
    return df.select("subject_id", F.concat(F.lit(prefix), name.cast("string")).alias("feature"),
                     F.col(value).cast("double").alias("value"))


def feature_tuples(labs: DataFrame, doses: DataFrame, procedure_counts: DataFrame,
                   patients: DataFrame, legacy: bool = False, prefix: bool = True) -> DataFrame:
    """Every family's event rows under prefixed names, before summing.

    ``labs`` and ``doses`` are the lab and drug extracts, ``procedure_counts``
    the procedure extract and ``patients`` the patient extract. With
    ``prefix=False`` names stand alone, as in earlier feature files, so a lab
    test and a procedure code that are written alike become one feature.
    """
    lab = _named(labs.where(F.col("itemid").isNotNull() & F.col("featurevalue").isNotNull()),
                 LAB, F.col("itemid"), "featurevalue")
    rx = _named(doses.where(F.col("drug").isNotNull() & F.col("featurevalue").isNotNull()),
                RX, F.col("drug"), "featurevalue")
    proc = _named(procedure_counts.where(F.col("icd9_code").isNotNull()),
                  PROC, F.col("icd9_code"), "featurecount")
    demo = _demographic_rows(patients, legacy)
    tuples = reduce(DataFrame.unionByName, [lab, rx, proc, demo])
    if prefix:
        return tuples
    return tuples.withColumn("feature", F.expr("substring(feature, locate(':', feature) + 1)"))


def merge_features(tuples: DataFrame) -> DataFrame:
    """Sum tuples sharing a patient and name; tuples without a patient are dropped.

    Summing the raw rows of all families in one aggregation gives the same
    sums as summing each family first, with one shuffle instead of several.
    """
    return (tuples.where(F.col("subject_id").isNotNull() & F.col("feature").isNotNull())
                  .groupBy("subject_id", "feature").agg(F.sum("value").alias("value")))


def constant_event_counts(labs: DataFrame, prescriptions: DataFrame,
                          procedures: DataFrame, weight: float = 1.0) -> DataFrame:
    """Every lab, drug order and procedure weighted ``weight`` instead of its value.

    With the default weight of 1 the sums are event counts per patient and
    feature. Rows without a patient or a name part are skipped.
    """
    lab = labs.where(F.col("itemid").isNotNull()).select(
        "subject_id", F.concat(F.lit(LAB), F.col("itemid").cast("string")).alias("feature"))
    rx = prescriptions.where(F.col("drug").isNotNull()).select(
        "subject_id", F.concat(F.lit(RX), F.col("drug")).alias("feature"))
    proc = procedures.where(F.col("icd9_code").isNotNull()).select(
        "subject_id", F.concat(F.lit(PROC), F.col("icd9_code")).alias("feature"))
    events = reduce(DataFrame.unionByName, [lab, rx, proc]).where(F.col("subject_id").isNotNull())
    return events.groupBy("subject_id", "feature").agg(
        (F.count(F.lit(1)) * F.lit(weight)).cast("double").alias("value"))


def feature_patients(merged: DataFrame) -> DataFrame:
    """Distinct patients with any feature: the rows of the feature matrix."""
    return merged.select("subject_id").distinct()


def feature_vocabulary(merged: DataFrame) -> DataFrame:
    """Number the distinct feature names 0, 1, 2, ... in binary order.

    The numbering runs over range partitions of the names (see
    ``dense_index``), not in one task. The result is stored, so using it
    twice reads the same numbers.
    """
    names = merged.select("feature").distinct()
    return dense_index(names, "feature", "feature_id")


def feature_vectors(merged: DataFrame, vocabulary: DataFrame, key: str = "subject_id") -> DataFrame:
    """One sparse vector per patient, or other ``key``: ``subject_id, size, indices, values``.

    ``indices`` ascend strictly; absent features mean 0, while tuples whose
    value is 0 keep their entry. The vocabulary is broadcast once its size is
    checked; a larger one is joined by a shuffle. ``vocabulary`` is the
    stored output of ``feature_vocabulary``.
    """
    vocab, _ = checked_broadcast(vocabulary, MAX_BROADCAST_VOCABULARY, already_stored=True)
    size = vocab.count()
    ided = merged.join(vocab, "feature").select(key, "feature_id", "value")
    grouped = ided.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("feature_id", "value"))).alias("_entries"))
    return grouped.select(
        key,
        F.lit(size).cast("int").alias("size"),
        F.transform("_entries", lambda e: e["feature_id"]).alias("indices"),
        F.transform("_entries", lambda e: e["value"]).alias("values"),
    )


def with_ml_vectors(vectors: DataFrame) -> DataFrame:
    """Store ``vectors`` with ``features``, a sparse ``pyspark.ml`` vector.

    The column replaces ``size``, ``indices`` and ``values``; all others stay.
    Spark keeps such a vector as a struct, and although no cast makes one of
    a plain struct, a Parquet reader that is told the type does. Solvers that
    pass over the rows many times then read the stored copy. Indices must
    ascend strictly.
    """
    from pyspark.ml.linalg import VectorUDT

    spark = vectors.sparkSession
    others = [f for f in vectors.schema.fields if f.name not in ("size", "indices", "values")]
    sparse = F.struct(F.lit(0).cast("byte").alias("type"), F.col("size").cast("int").alias("size"), "indices", "values")
    path = scratch_dir(spark, "vectors")
    vectors.select(*[f.name for f in others], sparse.alias("features")).write.parquet(path)
    return spark.read.schema(T.StructType([*others, T.StructField("features", VectorUDT())])).parquet(path)


def standardize(vectors: DataFrame, fit_on: DataFrame | None = None, with_mean: bool = True,
                features_col: str = "features", output_col: str = "scaled"):
    """Z-score each feature with the sample standard deviation.

    Absent entries count as 0. A feature with deviation 0 (or a single row)
    becomes 0. Statistics come from ``fit_on`` when given, else from
    ``vectors`` themselves. Returns the transformed DataFrame and the fitted
    ``StandardScalerModel``.
    """
    from pyspark.ml.feature import StandardScaler

    scaler = StandardScaler(withMean=with_mean, withStd=True, inputCol=features_col,
                            outputCol=output_col)
    model = scaler.fit(fit_on if fit_on is not None else vectors)
    return model.transform(vectors), model


def standardized_values(ml_vectors: DataFrame) -> DataFrame:
    """Dense standardized values of ``features`` per patient: ``subject_id, values``."""
    from pyspark.ml.functions import vector_to_array

    scaled, _ = standardize(ml_vectors)
    return scaled.select("subject_id", vector_to_array("scaled").alias("values"))


def standardized_features(vectors: DataFrame) -> DataFrame:
    """As ``standardized_values``, for the output of ``feature_vectors``."""
    return standardized_values(with_ml_vectors(vectors))


def feature_support(merged: DataFrame) -> DataFrame:
    """How widely each feature is carried: ``feature, patients, share, total``.

    ``patients`` is the number of patients with a tuple of that name,
    ``share`` that number over all feature patients, and ``total`` the sum
    of the values. Rare names (small ``share``) are candidates for pruning
    before vectors are built. Each (patient, name) appears once in the merged
    table, so counting rows counts patients; the number of feature patients
    is a scalar subquery computed once.
    """
    n = merged.select(F.count_distinct("subject_id")).scalar()
    return merged.groupBy("feature").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("value").alias("total")
    ).select("feature", "patients", (F.col("patients") / n).alias("share"), "total")
