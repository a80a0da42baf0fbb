"""The model's inputs: labelled and scoring populations, vocabulary, design matrix.

The design matrix has the 64 numeric features first (positions 1..64,
``is_organic`` as 0/1), then one indicator per value of each text feature
seen among labelled users, values in code-point order, positions continuing
from 65.  Values seen only when scoring have no indicator.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.operators.ranks import ranked

N_NUMERIC = len(schemas.NUMERIC_FEATURES)


def labelled_users(features: DataFrame, users: DataFrame) -> DataFrame:
    """Feature rows of users with a non-null fraud label, with ``is_fraud``."""
    labels = users.filter(F.col("is_fraud").isNotNull()).select("id_user", F.col("is_fraud").cast("int"))
    return features.join(labels, "id_user", "inner")


def scoring_population(features: DataFrame, users: DataFrame) -> DataFrame:
    """Feature rows of users without a non-null label (unlabelled or unregistered)."""
    labelled = users.filter(F.col("is_fraud").isNotNull()).select("id_user")
    return features.join(labelled, "id_user", "left_anti")


def with_labels(features: DataFrame, users: DataFrame) -> DataFrame:
    """All feature rows with ``is_fraud``, which is null for the scoring population."""
    labels = users.filter(F.col("is_fraud").isNotNull()).select("id_user", F.col("is_fraud").cast("int"))
    return features.join(labels, "id_user", "left")


def numeric_inputs(df: DataFrame) -> DataFrame:
    """The numeric model inputs as doubles (``is_organic`` as 1.0 / 0.0)."""
    return df.withColumns({c: F.col(c).cast("double") for c in schemas.NUMERIC_FEATURES})


def _category_pairs(df: DataFrame, cols=schemas.CATEGORY_COLUMNS) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])
    return df.select("id_user", F.explode(pairs).alias("p")).select("id_user", "p.column", "p.value")


def vocabulary(labelled: DataFrame, cols=schemas.CATEGORY_COLUMNS) -> DataFrame:
    """One indicator per (text column, value) seen among labelled users, in design order.

    There may be millions (e-mail domains, for example), so they are numbered by many tasks.
    """
    order = {c: i for i, c in enumerate(cols)}
    col_rank = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    pairs = _category_pairs(labelled, cols).select("column", "value").distinct()
    pairs = pairs.withColumn("_c", col_rank[F.col("column")])
    return ranked(pairs, [F.col("_c"), F.col("value")]).select(
        "column",
        "value",
        F.concat(F.col("column"), F.lit("_"), F.col("value")).alias("indicator"),
        (F.col("rank") + N_NUMERIC).cast("int").alias("position"),
    )


def design_matrix_long(labelled: DataFrame, vocab: DataFrame) -> DataFrame:
    """Every non-zero design input of each labelled user: (id_user, input, position, value)."""
    num = numeric_inputs(labelled)
    stack = F.array(
        *[
            F.struct(F.lit(c).alias("input"), F.lit(i + 1).alias("position"), F.col(c).alias("value"))
            for i, c in enumerate(schemas.NUMERIC_FEATURES)
        ]
    )
    numeric = (
        num.select("id_user", F.explode(stack).alias("x"))
        .select("id_user", "x.input", F.col("x.position").cast("int").alias("position"), "x.value")
        .filter(F.col("value") != 0)
    )
    cats = _category_pairs(labelled).join(vocab, ["column", "value"], "inner").select(
        "id_user", F.col("indicator").alias("input"), "position", F.lit(1.0).alias("value")
    )
    return numeric.unionByName(cats)


def align_to_vocabulary(scoring: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each scoring user's text values with the vocabulary indicator, or null when unseen."""
    cats = _category_pairs(scoring)
    return cats.join(vocab.select("column", "value", "indicator"), ["column", "value"], "left").select(
        "id_user", "column", "value", "indicator"
    )


def design_pipeline(cols=schemas.CATEGORY_COLUMNS) -> Pipeline:
    """Indexers and one-hot encoders for the text features, then one assembled vector.

    ``alphabetAsc`` orders each column's values; an unseen value maps to the
    extra slot that ``dropLast`` removes, so it encodes as all zeros.
    """
    stages = []
    for c in cols:
        stages.append(
            StringIndexer(inputCol=c, outputCol=f"{c}__idx", stringOrderType="alphabetAsc", handleInvalid="keep")
        )
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}__idx" for c in cols],
            outputCols=[f"{c}__vec" for c in cols],
            dropLast=True,
        )
    )
    stages.append(
        VectorAssembler(
            inputCols=list(schemas.NUMERIC_FEATURES) + [f"{c}__vec" for c in cols],
            outputCol="features",
            handleInvalid="keep",
        )
    )
    return Pipeline(stages=stages)


def fit_encoder(labelled: DataFrame) -> PipelineModel:
    return design_pipeline().fit(numeric_inputs(labelled))


def input_names(encoder: PipelineModel, cols=schemas.CATEGORY_COLUMNS) -> list[str]:
    """Names of the assembled inputs, in vector order."""
    names = list(schemas.NUMERIC_FEATURES)
    indexers = [s for s in encoder.stages if s.__class__.__name__ == "StringIndexerModel"]
    for c, idx in zip(cols, indexers):
        names += [f"{c}_{v}" for v in idx.labels]
    return names


def feature_drift(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Mean and sample deviation of each numeric feature in both populations.

    Both populations are stacked into long (feature, value) form and
    aggregated once per (population, feature): one shuffle, bounded output.
    """
    stack = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in schemas.NUMERIC_FEATURES])

    def long(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("pop"), F.explode(stack).alias("x")).select("pop", "x.feature", "x.value")

    stats = long(labelled, "train").unionByName(long(scoring, "score")).groupBy("feature").agg(
        F.avg(F.when(F.col("pop") == "train", F.col("value"))).alias("train_mean"),
        F.stddev_samp(F.when(F.col("pop") == "train", F.col("value"))).alias("train_std"),
        F.avg(F.when(F.col("pop") == "score", F.col("value"))).alias("score_mean"),
        F.stddev_samp(F.when(F.col("pop") == "score", F.col("value"))).alias("score_std"),
    )
    names = labelled.sparkSession.createDataFrame([(c,) for c in schemas.NUMERIC_FEATURES], "feature string")
    out = names.join(stats, "feature", "left")
    return out.withColumn("mean_shift", F.col("score_mean") - F.col("train_mean"))


def fraud_rate_by(labelled: DataFrame, col: str) -> DataFrame:
    """Labelled users, fraud users and fraud rate per value of ``col``."""
    return labelled.groupBy(col).agg(
        F.count(F.lit(1)).alias("n_users"), F.count_if(F.col("is_fraud") == 1).alias("n_fraud")
    ).withColumn("fraud_rate", F.col("n_fraud") / F.col("n_users").cast("double"))
