"""Mortality models: labelled examples, a repeatable split, training and scoring.

Models are ``pyspark.ml`` estimators fitted on DataFrames of labelled
vectors (``features``, sparse or dense). Their statistics are gathered with
tree aggregation, so training scales with the cluster. Scores are computed by
``transform`` on the executors and paired with the label and patient id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import split_fraction

SEED = 11
#: Penalty strengths to choose from, and shares of it that fall on absolute weights.
PENALTIES = (0.01, 0.03, 0.1, 0.3)
L1_SHARES = (0.0, 0.2, 0.7)


def with_labels(vectors: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``label`` to patient vectors: death (1.0) or survival (0.0).

    ``patients`` is the patient extract. Patient rows with a flag other than
    0 or 1 are dropped, and so are vectors without a patient row. Several
    patient rows of one subject give several examples.
    """
    flags = patients.where(F.col("expire_flag").isin(0, 1)).select(
        "subject_id", F.col("expire_flag").cast("double").alias("label"))
    return vectors.join(flags, "subject_id")


def labelled_examples(standardized: DataFrame, patients: DataFrame) -> DataFrame:
    """``subject_id, label, features`` from standardized ``subject_id, values``."""
    return with_labels(standardized, patients).select("subject_id", "label", F.col("values").alias("features"))


def train_test_split(examples: DataFrame, train: float = 0.6, seed: int = SEED) -> DataFrame:
    """Add ``split``: 'train' or 'test', a function of seed and subject only.

    The split does not depend on partitioning, row order or other rows, so it
    repeats exactly on every run and every cluster size.
    """
    return examples.withColumn(
        "split", F.when(split_fraction("subject_id", seed) < train, "train").otherwise("test"))


def _prob_one(col: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(col)[1]


def fit_logistic(train: DataFrame, fit_intercept: bool = True, max_iter: int = 100):
    """Binary logistic regression (L-BFGS, no regularization) on train-scaled features.

    The estimator scales by the deviations of the training rows only, so
    nothing about the held-out rows leaks into the model. Sparse vectors stay
    sparse: with an intercept, centring them would not change the optimum.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(labelCol="label", family="binomial", maxIter=max_iter, regParam=0.0,
                            fitIntercept=fit_intercept, standardization=True)
    return Pipeline(stages=[lr]).fit(train)


def score_probability(model, examples: DataFrame, keep: tuple[str, ...] = ("subject_id", "label")) -> DataFrame:
    """The ``keep`` columns with ``score``, the chance of label 1, and ``prediction``."""
    scored = model.transform(examples)
    score = _prob_one("probability")
    return scored.select(*keep, score.alias("score"),
                         F.when(score > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def score_or_constant(model, train: DataFrame, examples: DataFrame,
                      keep: tuple[str, ...] = ("subject_id", "label")) -> DataFrame:
    """As ``score_probability``; without a model the only label of ``train`` is the score, if it has one."""
    if model is not None:
        return score_probability(model, examples, keep)
    row = train.select("label").first()
    score = F.lit(row and row.label).cast("double")
    return examples.select(*keep, score.alias("score"), score.alias("prediction"))


def fit_forest_regressor(train: DataFrame, num_trees: int = 3, max_depth: int = 4,
                         max_bins: int = 32, seed: int = SEED):
    """Regression forest on the 0/1 label, variance impurity, a third of features per split."""
    from pyspark.ml.regression import RandomForestRegressor

    rf = RandomForestRegressor(labelCol="label", numTrees=num_trees,
                               maxDepth=max_depth, maxBins=max_bins, impurity="variance",
                               featureSubsetStrategy="onethird", seed=seed)
    return rf.fit(train)


def score_regression(model, examples: DataFrame) -> DataFrame:
    """``subject_id, label, prediction`` with the forest's mean prediction."""
    return model.transform(examples).select("subject_id", "label", "prediction")


def fit_forest_classifier(train: DataFrame, num_trees: int = 3, max_depth: int = 4,
                          max_bins: int = 32, seed: int = SEED):
    """Classification forest for death."""
    from pyspark.ml.classification import RandomForestClassifier

    rf = RandomForestClassifier(labelCol="label", numTrees=num_trees,
                                maxDepth=max_depth, maxBins=max_bins, seed=seed)
    return rf.fit(train)


def score_classifier(model, examples: DataFrame) -> DataFrame:
    """``subject_id, label, score, prediction`` from a probabilistic classifier."""
    scored = model.transform(examples)
    return scored.select("subject_id", "label", _prob_one("probability").alias("score"),
                         "prediction")


def fit_linear_svm(train: DataFrame, max_iter: int = 100, reg_param: float = 0.0):
    """Linear support vector machine (hinge loss) with an intercept."""
    from pyspark.ml.classification import LinearSVC

    svm = LinearSVC(labelCol="label", fitIntercept=True,
                    maxIter=max_iter, regParam=reg_param)
    return svm.fit(train)


def score_margin(model, examples: DataFrame) -> DataFrame:
    """``subject_id, label, margin, prediction`` with prediction 1 when margin > 0."""
    scored = model.transform(examples)
    margin = _prob_one("rawPrediction")
    return scored.select("subject_id", "label", margin.alias("margin"),
                         F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"))


def fit_penalized_logistic(train: DataFrame, strengths=PENALTIES, mixes=L1_SHARES, seed: int = SEED):
    """Logistic regression with the elastic-net penalty that validates best.

    A quarter of the training patients, chosen by hash, is set aside to
    compare every strength and share of absolute weights by the area under
    the ROC curve; the best penalty is then fitted on all training rows. The
    strongest one is used where either part lacks one of the labels. Returns
    a pipeline model, or None where ``train`` does not hold both labels.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    parts = train_test_split(train, 0.75, seed + 1)
    found = {(r.split, r.label) for r in parts.select("split", "label").distinct().collect()}
    if len({label for _, label in found}) < 2:
        return None
    candidates = [(strength, mix) for strength in sorted(strengths, reverse=True) for mix in mixes]
    best = candidates[0]

    def estimator(candidate):
        strength, mix = candidate
        return LogisticRegression(labelCol="label", family="binomial", maxIter=100, standardization=True,
                                  regParam=strength, elasticNetParam=mix)

    if len(found) == 4:
        fitting, checking = (parts.where(F.col("split") == s).select("label", "features") for s in ("train", "test"))
        measure = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
        # The fits are independent, and each is a chain of small jobs.
        with ThreadPoolExecutor(max_workers=4) as pool:
            areas = list(pool.map(lambda c: measure.evaluate(estimator(c).fit(fitting).transform(checking)), candidates))
        best = candidates[areas.index(max(areas))]
    return Pipeline(stages=[estimator(best)]).fit(train)


def save_model(model, path: str) -> str:
    """Store a fitted model, replacing an earlier one at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_pipeline(path: str):
    """Load a stored pipeline model for batch scoring."""
    from pyspark.ml import PipelineModel

    return PipelineModel.load(path)
