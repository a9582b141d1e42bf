"""Training jobs for the traffic-density model.

The training set is the exact heatmap of one day from ``vehicle_positions``
(cell-hours below the parked-fleet threshold, no NaN coordinate), split
80/20 by a seeded hash. Three-fold cross-validation picks the forest
setting, the winner is refitted on the training part and scored on the test
part. The training set is checkpointed in a layout that depends only on the
data, so the thirteen fits and the scoring read stored rows instead of
recomputing the heatmap, and a seeded forest comes out the same every run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import aggregates
from fleetlake.operators import model as density
from fleetlake.plans.common import DEFAULT_DAY, load, log, output_dir
from fleetlake.sources import tables

SILVER_TABLE = "vehicle_positions"
EXPERIMENT = "traffic_density"
RUN_NAME = "RandomForest_GridSearch_CV"
MODEL_FOLDER = "traffic_density_model"

# Model rows of the day's exact heatmap, for DuckDB over vehicle_positions.
DENSITY_TRAINING_SET_SQL = """
WITH heatmap AS (
  SELECT CASE WHEN regexp_matches(CAST(latitude AS VARCHAR), '(?i)nan|inf') THEN latitude
              ELSE CAST(round(TRY_CAST(latitude AS DECIMAL(18, 9)), 3) AS DOUBLE) END AS grid_lat,
         CASE WHEN regexp_matches(CAST(longitude AS VARCHAR), '(?i)nan|inf') THEN longitude
              ELSE CAST(round(TRY_CAST(longitude AS DECIMAL(18, 9)), 3) AS DOUBLE) END AS grid_lon,
         CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
         count(*) AS traffic_density
  FROM vehicle_positions
  WHERE CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-11-20'
  GROUP BY ALL
)
SELECT grid_lat, grid_lon, hour_of_day, CAST(traffic_density AS DOUBLE) AS label
FROM heatmap
WHERE traffic_density < 50 AND NOT CAST(grid_lat AS VARCHAR) ILIKE '%nan' AND NOT CAST(grid_lon AS VARCHAR) ILIKE '%nan'
"""


def training_set(silver: DataFrame, day: str = DEFAULT_DAY, max_density: int = density.MAX_DENSITY) -> DataFrame:
    """Model rows of one day's exact heatmap."""
    return density.training_frame(aggregates.grid_heatmap(silver, day, exact=True), max_density)


def density_training_set(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, max_density: int = density.MAX_DENSITY
) -> DataFrame:
    """Cell, hour and density label of one day, without parked fleets or NaN cells."""
    return training_set(load(spark, tables_dir, SILVER_TABLE), day, max_density)


def stored_split(spark: SparkSession, silver: DataFrame, day: str = DEFAULT_DAY, seed: int = density.SEED) -> DataFrame:
    """The tagged training set, checkpointed so that every fit reads stored rows.

    Its layout follows the data only: hash-partitioned and sorted by cell and hour.
    """
    tables.checkpoint_root(spark)
    tagged = density.with_split(training_set(silver, day), seed=seed)
    return density.fixed_layout(tagged, density.LAYOUT_PARTITIONS).checkpoint(eager=True)


def train_test_split(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, seed: int = density.SEED) -> DataFrame:
    """The training set with each row tagged ``train`` (about 80%) or ``test``."""
    tagged = stored_split(spark, load(spark, tables_dir, SILVER_TABLE), day, seed)
    sizes = density.split_sizes(tagged).first()
    log.info("split sizes: total %s, train %s, test %s", sizes.total_rows, sizes.train_rows, sizes.test_rows)
    return tagged


@dataclass
class TrainingRun:
    """One training run: the tagged training set, its parts, tuning, test predictions and metrics."""

    tagged: DataFrame
    train: DataFrame
    test: DataFrame
    tuning: density.TuningResult
    predictions: DataFrame
    metrics: dict
    model_path: str | None = None


def train_density_model(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    seed: int = density.SEED,
    parallelism: int = 8,
) -> TrainingRun:
    """Split, cross-validate, refit the best setting and score the test part."""
    return train_on_silver(spark, load(spark, tables_dir, SILVER_TABLE), day, seed, parallelism)


def train_on_silver(
    spark: SparkSession,
    silver: DataFrame,
    day: str = DEFAULT_DAY,
    seed: int = density.SEED,
    parallelism: int = 8,
) -> TrainingRun:
    """:func:`train_density_model` on a given silver table."""
    tagged = stored_split(spark, silver, day, seed)
    train = tagged.filter(F.col("part") == "train").drop("part")
    test = tagged.filter(F.col("part") == "test").drop("part")
    tuning = density.tune(train, seed=seed, parallelism=parallelism)
    predictions = density.predict(tuning.model, test)
    sizes = density.split_sizes(tagged).first()
    scores = density.evaluate(predictions).first()
    num_trees, max_depth = density.best_params(tuning.model)
    metrics = {
        "total_rows": sizes.total_rows,
        "train_rows": sizes.train_rows,
        "test_rows": sizes.test_rows,
        "rmse": float(scores.rmse),
        "r2": float(scores.r2),
        "best_num_trees": num_trees,
        "best_max_depth": max_depth,
    }
    log.info("density model: %s", metrics)
    return TrainingRun(tagged, train, test, tuning, predictions, metrics)


def record_run(
    spark: SparkSession,
    run: TrainingRun,
    out: str,
    experiment: str = EXPERIMENT,
    run_name: str = RUN_NAME,
) -> TrainingRun:
    """Log the run's metrics to the runs table and save the fitted model."""
    run.model_path = f"{out}/{MODEL_FOLDER}"
    density.save_model(run.tuning.model, run.model_path)
    m = run.metrics
    density.log_run(spark, f"{out}/runs", experiment, run_name, m["rmse"], m["r2"], m["best_num_trees"])
    return run


METRIC_COLUMNS = "total_rows bigint, train_rows bigint, test_rows bigint, rmse double, r2 double, best_num_trees int, best_max_depth int"


def density_model_training(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    out_dir: str | None = None,
    experiment: str = EXPERIMENT,
    run_name: str = RUN_NAME,
) -> DataFrame:
    """Train and tune the model, record the run, save the model; one row of results."""
    out = output_dir(spark, out_dir, "models")
    run = record_run(spark, train_density_model(spark, tables_dir, day), out, experiment, run_name)
    m = run.metrics
    row = [tuple(m[k] for k in ("total_rows", "train_rows", "test_rows", "rmse", "r2", "best_num_trees", "best_max_depth"))]
    return spark.createDataFrame(row, METRIC_COLUMNS)


def tuning_scores(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Mean cross-validated RMSE of each forest setting, with the winner flagged."""
    return density.tuning_scores(spark, train_density_model(spark, tables_dir, day).tuning)


def density_predictions(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Prediction beside the true label for each held-out test row."""
    run = train_density_model(spark, tables_dir, day)
    return run.predictions.select("hour_of_day", "grid_lat", "grid_lon", "label", "prediction")


def forecast_density(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    day: str = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every forecast request with the saved model.

    Loads the model at ``model_path``, or else the one that an earlier run saved
    in ``out_dir``; only where there is none does it train and save one first.
    Features are used as given; a null feature gives a null prediction.
    """
    if model_path is None:
        out = output_dir(spark, out_dir, "models")
        model_path = f"{out}/{MODEL_FOLDER}"
        if not tables.path_exists(spark, f"{model_path}/metadata"):
            record_run(spark, train_density_model(spark, tables_dir, day), out)
    requests = load(spark, tables_dir, "forecast_requests").select("request_id", *density.FEATURES)
    scored = density.predict(density.load_model(model_path), requests)
    return scored.select("request_id", "grid_lat", "grid_lon", "hour_of_day", "prediction")


def model_reload_check(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, out_dir: str | None = None
) -> DataFrame:
    """Save the tuned model, load it back and score the training set with both."""
    out = output_dir(spark, out_dir, "models")
    run = train_density_model(spark, tables_dir, day)
    path = f"{out}/{MODEL_FOLDER}"
    density.save_model(run.tuning.model, path)
    loaded: PipelineModel = density.load_model(path)
    rows = run.tagged.drop("part")
    saved = density.predict(run.tuning.model, rows, "prediction_saved")
    both = density.predict(loaded, saved, "prediction_loaded")
    return both.select("grid_lat", "grid_lon", "hour_of_day", "prediction_saved", "prediction_loaded")


def run_log(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    out_dir: str | None = None,
    experiment: str = EXPERIMENT,
    run_name: str = RUN_NAME,
) -> DataFrame:
    """Train once, append the run to the runs table and return the table."""
    out = output_dir(spark, out_dir, "models")
    record_run(spark, train_density_model(spark, tables_dir, day), out, experiment, run_name)
    return tables.read_table(spark, f"{out}/runs")


BACKTEST_COLUMNS = "test_date date, train_rows bigint, test_rows bigint, mean_rmse double, model_rmse double"


def density_backtest(spark: SparkSession, tables_dir: str, num_trees: int = 50, max_depth: int = 10, out_dir: str | None = None) -> DataFrame:
    """How well density is forecast for unseen days: each date is predicted from all earlier ones.

    ``mean_rmse`` is the error of always predicting the mean of the earlier dates. Every
    test row is stored with its label and prediction, in ``backtest_predictions``.
    """
    path = f"{output_dir(spark, out_dir, 'models')}/backtest_predictions"
    tables.checkpoint_root(spark)
    heatmap = aggregates.grid_heatmap(load(spark, tables_dir, SILVER_TABLE), exact=True, by_date=True)
    rows = density.fixed_layout(density.training_frame(heatmap, carry=("date",)), density.LAYOUT_PARTITIONS, ["date", *density.FEATURES])
    rows = rows.checkpoint(eager=True)
    dates = [row.date for row in rows.select("date").distinct().orderBy("date").collect()]

    def forecast(date) -> DataFrame:
        """The date's rows with their prediction and what is known of the rows before."""
        earlier = rows.filter(F.col("date") < F.lit(date))
        model = density.density_pipeline(numTrees=num_trees, maxDepth=max_depth)[0].fit(earlier)
        known = earlier.agg(F.count("label"), F.avg("label")).first()
        scored = density.predict(model, rows.filter(F.col("date") == F.lit(date)))
        return scored.select(F.col("date").alias("test_date"), *density.FEATURES, "label", "prediction", F.lit(known[0]).alias("train_rows"), F.lit(known[1]).alias("train_mean"))

    if len(dates) < 2:
        return spark.createDataFrame([], BACKTEST_COLUMNS)
    # Forests are built in rounds with little work each, so a few are fitted at the same time.
    with ThreadPoolExecutor(4) as pool:
        forecasts = list(pool.map(inheritable_thread_target(spark)(forecast), dates[1:]))
    tables.replace_table(reduce(DataFrame.unionByName, forecasts), path)

    def rmse(guess: str) -> Column:
        """Root mean squared error of a column."""
        return F.sqrt(F.avg(F.pow(F.col("label") - F.col(guess), 2)))

    found = tables.read_table(spark, path).groupBy("test_date", "train_rows")
    errors = found.agg(F.count("label").alias("test_rows"), rmse("train_mean").alias("mean_rmse"), rmse("prediction").alias("model_rmse"))
    return errors.select("test_date", F.col("train_rows").cast("bigint").alias("train_rows"), "test_rows", "mean_rmse", "model_rmse")
