"""Cross-validation folds, class weights, the saved fraud model and its importances."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_FOLDS = 5
SEED = 42
# Rows are ranked inside this many hash buckets per class (see stratified_folds).
FOLD_BUCKETS = 1024


def stratified_folds(labelled: DataFrame, k: int = N_FOLDS, seed: int = SEED,
                     buckets: int = FOLD_BUCKETS) -> DataFrame:
    """(id_user, is_fraud, fold): a seeded shuffle dealt round-robin within each class.

    Users are ordered inside each class by a seeded hash.  Rather than rank
    a whole class in one task, each class is cut into hash buckets, ranked
    inside the bucket, and shifted by the sizes of the earlier buckets (a
    table of at most 2 x ``buckets`` rows).  Fold = rank mod k, so fold sizes
    within a class differ by at most one.
    """
    h = F.xxhash64(F.lit(seed), F.col("id_user"))
    rows = labelled.select("id_user", F.col("is_fraud").cast("int").alias("is_fraud")).withColumns(
        {"_h": h, "_b": F.pmod(h, F.lit(buckets))}
    )
    local = Window.partitionBy("is_fraud", "_b").orderBy("_h", "id_user")
    rows = rows.withColumn("_r", F.row_number().over(local))
    sizes = rows.groupBy("is_fraud", "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "is_fraud",
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("is_fraud").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    ranked = rows.join(F.broadcast(offsets), ["is_fraud", "_b"])
    return ranked.select(
        "id_user", "is_fraud", (F.pmod(F.col("_off") + F.col("_r") - 1, F.lit(k)) + 1).cast("int").alias("fold")
    )


def class_weights(folded: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Per fold: positive and negative training rows and the positive weight neg / max(pos, 1)."""
    per = folded.groupBy("fold").agg(
        F.count_if(F.col("is_fraud") == 1).alias("pos"), F.count_if(F.col("is_fraud") == 0).alias("neg")
    )
    all_pos = folded.agg(F.count_if(F.col("is_fraud") == 1)).scalar()
    all_neg = folded.agg(F.count_if(F.col("is_fraud") == 0)).scalar()
    folds = folded.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    out = folds.join(per, "fold", "left").select(
        "fold",
        (all_pos - F.coalesce(F.col("pos"), F.lit(0))).alias("train_pos"),
        (all_neg - F.coalesce(F.col("neg"), F.lit(0))).alias("train_neg"),
    )
    return out.withColumn(
        "scale_pos_weight", F.col("train_neg") / F.greatest(F.col("train_pos"), F.lit(1)).cast("double")
    )


@dataclass(frozen=True)
class BoostingParams:
    """Settings of the boosted trees; the shares are drawn anew for every tree (rows) and split (columns)."""

    n_trees: int = 900
    max_depth: int = 5
    learning_rate: float = 0.035
    row_sample: float = 0.82
    column_sample: float = 0.82
    min_rows: int = 3
    max_bins: int = 64
    seed: int = SEED

    def classifier(self, model: int) -> GBTClassifier:
        return GBTClassifier(
            labelCol="is_fraud", weightCol="weight", maxIter=self.n_trees, maxDepth=self.max_depth,
            stepSize=self.learning_rate, subsamplingRate=self.row_sample,
            featureSubsetStrategy=str(self.column_sample), minInstancesPerNode=self.min_rows,
            maxBins=self.max_bins, seed=self.seed + model,
        )


@dataclass(frozen=True)
class FraudModel:
    """What scoring needs: the encoder with its vocabulary, and the trees fitted on its inputs."""

    encoder: PipelineModel
    trees: GBTClassificationModel


def weighted(train: DataFrame) -> DataFrame:
    """Add ``weight``: negatives / max(positives, 1) for a positive row, 1 for a negative one."""
    fraud = F.col("is_fraud") == 1
    counts = train.agg(F.count_if(fraud).alias("pos"), F.count_if(~fraud).alias("neg")).first()
    return train.withColumn("weight", F.when(fraud, F.lit(counts.neg / max(counts.pos, 1))).otherwise(1.0))


def fit_models(design: DataFrame, models: list[int], params: BoostingParams, path: str) -> None:
    """Fit and save each model in ``models`` under ``path``; model m learns from the rows whose fold is not m.

    ``design`` has is_fraud (0/1), fold and the vector ``features``.  A fit is a long chain of short jobs,
    so the models are fitted side by side, from one thread each.
    """

    def fit(model: int) -> None:
        train = weighted(design.filter(F.col("fold") != model))
        params.classifier(model).fit(train).save(f"{path}/{model}")

    with ThreadPoolExecutor(len(models)) as pool:
        list(pool.map(fit, models))


def load_model(spark: SparkSession, path: str, model: int = 0) -> FraudModel:
    """The model stored in ``path``; 0 is the final fit, 1 and up are the cross-validation folds."""
    return FraudModel(PipelineModel.load(f"{path}/encoder"), GBTClassificationModel.load(f"{path}/trees/{model}"))


def probability(trees: GBTClassificationModel, inputs: DataFrame, col: str = "score") -> DataFrame:
    """``inputs`` with the chance of fraud that the trees give their ``features``."""
    return trees.transform(inputs).withColumn(col, vector_to_array("probability")[1])


def positive_probability(model: FraudModel, df: DataFrame, col: str = "score") -> DataFrame:
    return probability(model.trees, model.encoder.transform(df), col)


def logloss_curve(trees: GBTClassificationModel, held: DataFrame) -> list[float]:
    """Mean log loss of the held-out rows when only the first 1, 2, ... trees count.

    Spark's loss for these trees is twice the usual log loss.
    """
    return [loss / 2 for loss in trees.evaluateEachIteration(held.withColumn("weight", F.lit(1.0)))]


def split_gains(spark: SparkSession, path: str, folds: list[int], names: list[str]) -> DataFrame:
    """(fold, feature, gain): mean gain of the splits on each input in each fold's saved trees."""
    inputs = spark.createDataFrame(list(enumerate(names)), "input int, feature string")
    parts = [spark.read.parquet(f"{path}/{fold}/data").withColumn("fold", F.lit(fold)) for fold in folds]
    splits = reduce(DataFrame.unionByName, parts).filter("nodeData.leftChild >= 0")
    per_input = splits.groupBy("fold", F.col("nodeData.split.featureIndex").alias("input")).agg(
        F.avg("nodeData.gain").alias("gain")
    )
    return per_input.join(inputs, "input").select("fold", "feature", "gain")


def mean_importance(per_fold: DataFrame) -> DataFrame:
    """Mean gain per input over the folds that used it (absence is not zero), with the fold count."""
    return per_fold.groupBy("feature").agg(
        F.avg("gain").alias("gain_importance"), F.count(F.lit(1)).cast("int").alias("n_folds")
    )


def top_features(importance: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` inputs with the highest mean gain, ranked from 1 (ties by name)."""
    best = [F.desc("gain_importance"), F.asc("feature")]
    top = importance.orderBy(*best).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*best)).alias("rank"), "feature", "gain_importance")
