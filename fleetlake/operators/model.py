"""Traffic-density model: a random forest of pings per cell-hour from the
cell's coordinates and the hour.

The training set is one day's heatmap, so it is bounded by the covered area
times 24 hours, whatever the volume of pings behind it. Splits and folds
come from a seeded hash of each row's cell and hour rather than from
per-partition sampling, so they do not change with partitioning or retries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas

FEATURES = ["grid_lat", "grid_lon", "hour_of_day"]
SEED = 42
MAX_DENSITY = 50
NUM_TREES = (20, 50)
MAX_DEPTH = (5, 10)
FOLDS = 3
# Partitions of the stored training set. The forest samples rows by partition, so another number gives another forest.
LAYOUT_PARTITIONS = 8

_UNIT = float(1 << 53)


def drop_depots(heatmap: DataFrame, max_density: int = MAX_DENSITY) -> DataFrame:
    """Cell-hours with density strictly below ``max_density``; parked fleets go."""
    return heatmap.filter(F.col("traffic_density") < max_density)


def training_frame(heatmap: DataFrame, max_density: int = MAX_DENSITY, carry: Sequence[str] = ()) -> DataFrame:
    """Model rows from a heatmap: the three features and density as a double label, after the columns to ``carry``.

    Parked-fleet cells and cells with a NaN coordinate are left out; (0, 0)
    and out-of-range cells stay.
    """
    usable = drop_depots(heatmap, max_density).filter(~F.isnan("grid_lat") & ~F.isnan("grid_lon"))
    return usable.select(
        *carry,
        F.col("grid_lat").cast("double"),
        F.col("grid_lon").cast("double"),
        F.col("hour_of_day").cast("int"),
        F.col("traffic_density").cast("double").alias("label"),
    )


def uniform_hash(seed: int, keys: Sequence[str] = FEATURES) -> Column:
    """A value in [0, 1) drawn from a seeded 64-bit hash of the key columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 53)) / F.lit(_UNIT)


def with_split(
    df: DataFrame,
    train_fraction: float = 0.8,
    seed: int = SEED,
    keys: Sequence[str] = FEATURES,
    part_col: str = "part",
) -> DataFrame:
    """Tag each row ``train`` (with probability ``train_fraction``) or ``test``."""
    part = F.when(uniform_hash(seed, keys) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(part_col, part)


def train_test_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = SEED, keys: Sequence[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test parts, about ``weights`` of the rows each."""
    tagged = with_split(df, weights[0] / sum(weights), seed, keys)
    train = tagged.filter(F.col("part") == "train").drop("part")
    test = tagged.filter(F.col("part") == "test").drop("part")
    return train, test


def split_sizes(tagged: DataFrame, part_col: str = "part") -> DataFrame:
    """Total, training and test row counts in one pass."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col(part_col) == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col(part_col) == "test", 1)).alias("test_rows"),
    )


def fixed_layout(df: DataFrame, partitions: int, keys: Sequence[str] = FEATURES) -> DataFrame:
    """Hash-partition by the row key and sort each partition by it.

    The forest draws its bootstrap samples per partition in row order, so a
    layout that depends only on the data (not on the cluster or on shuffle
    arrival order) keeps a seeded model repeatable.
    """
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def with_folds(df: DataFrame, folds: int = FOLDS, seed: int = SEED, keys: Sequence[str] = FEATURES, fold_col: str = "fold") -> DataFrame:
    """Add a cross-validation fold number 0..folds-1 from a seeded hash."""
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), *keys), F.lit(folds)).cast("int")
    return df.withColumn(fold_col, fold)


def assemble_features(cols: Sequence[str] = FEATURES, output: str = "features") -> VectorAssembler:
    """Pack the unscaled feature columns into one vector.

    Null features are kept (as NaN) so that scoring never fails; callers null
    out such predictions.
    """
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="keep")


def density_regressor(seed: int = SEED, **params) -> RandomForestRegressor:
    """Random-forest regression of the density label; other settings are MLlib defaults."""
    return RandomForestRegressor(featuresCol="features", labelCol="label", seed=seed, **params)


def density_pipeline(seed: int = SEED, **forest_params) -> tuple[Pipeline, RandomForestRegressor]:
    """Feature assembly and the forest, so the model takes plain feature columns."""
    forest = density_regressor(seed, **forest_params)
    return Pipeline(stages=[assemble_features(), forest]), forest


def param_grid(forest: RandomForestRegressor, num_trees: Sequence[int] = NUM_TREES, max_depth: Sequence[int] = MAX_DEPTH) -> list[dict]:
    """Candidate settings, tree count outer and depth inner: (20, 5), (20, 10), (50, 5), (50, 10)."""
    return [{forest.numTrees: n, forest.maxDepth: d} for n in num_trees for d in max_depth]


@dataclass
class TuningResult:
    """The refitted best pipeline, each setting's mean RMSE and the winning setting."""

    model: PipelineModel
    scores: list[tuple[int, int, float]]
    best_num_trees: int
    best_max_depth: int


def tune(
    train: DataFrame,
    num_trees: Sequence[int] = NUM_TREES,
    max_depth: Sequence[int] = MAX_DEPTH,
    folds: int = FOLDS,
    seed: int = SEED,
    parallelism: int = 8,
) -> TuningResult:
    """Cross-validate every setting on ``train`` and refit the best on all of it.

    The lowest mean RMSE over the folds wins; ties go to the earlier setting.
    """
    pipeline, forest = density_pipeline(seed)
    grid = param_grid(forest, num_trees, max_depth)
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse"),
        numFolds=folds,
        foldCol="fold",
        parallelism=parallelism,
        seed=seed,
    )
    fitted: CrossValidatorModel = validator.fit(with_folds(train, folds, seed))
    scores = [(int(m[forest.numTrees]), int(m[forest.maxDepth]), float(s)) for m, s in zip(grid, fitted.avgMetrics)]
    best = min(range(len(scores)), key=lambda i: (scores[i][2], i))
    return TuningResult(fitted.bestModel, scores, scores[best][0], scores[best][1])


def tuning_scores(spark: SparkSession, result: TuningResult) -> DataFrame:
    """One row per setting with its mean cross-validated RMSE and the winner flagged."""
    rows = [
        (n, d, s, n == result.best_num_trees and d == result.best_max_depth) for n, d, s in result.scores
    ]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_rmse double, is_best boolean")


def predict(model: PipelineModel, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Score rows with plain feature columns; a null feature gives a null prediction."""
    scored = model.transform(df).drop("features")
    missing = F.col(FEATURES[0]).isNull()
    for name in FEATURES[1:]:
        missing = missing | F.col(name).isNull()
    value = F.when(missing, F.lit(None).cast("double")).otherwise(F.col("prediction"))
    if prediction_col == "prediction":
        return scored.withColumn("prediction", value)
    return scored.withColumn(prediction_col, value).drop("prediction")


def evaluate(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE and R-squared (1 - SSE/SST) of the predictions, in one pass.

    With constant labels (SST of 0) R-squared is NaN for a perfect fit and
    minus infinity otherwise, as in Spark's regression metrics.
    """
    err = F.col(label) - F.col(prediction)
    sums = predictions.agg(F.avg(err * err).alias("mse"), F.var_pop(label).alias("var"))
    mse, var = F.col("mse"), F.col("var")
    r2 = (
        F.when(var > 0, F.lit(1.0) - mse / var)
        .when(mse > 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
    return sums.select(F.sqrt(mse).alias("rmse"), r2.alias("r2"))


def best_params(model: PipelineModel) -> tuple[int, int]:
    """Tree count and depth of a fitted density pipeline."""
    forest = model.stages[-1]
    return int(forest.getNumTrees), int(forest.getOrDefault("maxDepth"))


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline, replacing any model already at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a fitted pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


def log_run(
    spark: SparkSession,
    path: str,
    experiment: str,
    run_name: str,
    rmse: float,
    r2: float,
    best_num_trees: int,
    recorded_at: dt.datetime | None = None,
) -> None:
    """Append one training run's metrics and chosen tree count to the runs table."""
    stamp = recorded_at or dt.datetime.now(dt.timezone.utc)
    row = [(experiment, run_name, float(rmse), float(r2), int(best_num_trees), stamp)]
    spark.createDataFrame(row, schemas.RUN_LOG).coalesce(1).write.mode("append").parquet(path)
