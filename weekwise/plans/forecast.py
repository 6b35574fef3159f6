"""Demand forecasting from promotion and holiday features.

One global model per algorithm predicts weekly quantity from the week
number, the discount fraction and a holiday code. Rows are split by period:
training up to a cutoff week, testing after it. Test predictions are saved
in long form, an actual row and a predicted row per test row.

Fitting is distributed by Spark ML (tree histograms and the least-squares
normal equations are aggregated across tasks); the training table is
persisted while models are fitted so the source is read once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.flags import flag_code
from weekwise.functions.numeric import number_text
from weekwise.operators.columns import order_by_period
from weekwise.operators.sets import stack_measures
from weekwise.sources.tables import read_table, work_dir

FEATURES = ("week", "pro_percent", "holidaycode")
LABEL = "qty"
DEFAULT_START, DEFAULT_END, DEFAULT_CUTOFF = "201501", "201652", "201630"
FOREST_SEED = 20160630
#: Training rows of a task, and the fewest tasks.
TRAIN_ROWS, LEAST_TASKS = 1_000_000, 8
MEASURES = {"REAL-QTY": "qty", "PREDICTION-QTY": "prediction"}
ID_COLUMNS = ("productgroup", "product", "item", "yearweek")


def demand_table(promo: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                 cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Typed features, label, flag codes and the train/test split label for
    rows with a period in ``start..end`` (text comparison)."""
    rows = promo.where(F.col("yearweek").between(start, end))
    return rows.select(
        "regionid", "productgroup", "product", "item", "yearweek",
        number_text("week").try_cast("double").alias("week"),
        F.col("qty").cast("double").alias("qty"),
        F.col("pro_percent").cast("double").alias("pro_percent"),
        flag_code("promotion").alias("promotioncode"),
        flag_code("holiday").alias("holidaycode"),
        F.when(F.col("yearweek") <= cutoff, "train").otherwise("test").alias("split"),
    )


def split_by_period(table: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                    period: str = "yearweek") -> tuple[DataFrame, DataFrame]:
    """(training rows up to and including ``cutoff``, later test rows)."""
    return table.where(F.col(period) <= cutoff), table.where(F.col(period) > cutoff)


def usable(table: DataFrame) -> DataFrame:
    """Rows whose label and features are all present."""
    cond = F.col(LABEL).isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return table.where(cond).withColumn("holidaycode", F.col("holidaycode").cast("double"))


def assemble_features(cols: Iterable[str] = FEATURES) -> VectorAssembler:
    """Feature vector of continuous columns; a null feature is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol="features")


def make_regressor(model: str, seed: int = FOREST_SEED):
    """The estimator for ``tree``, ``linear`` or ``forest``."""
    if model == "tree":
        return DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=5,
                                     maxBins=32, impurity="variance")
    if model == "linear":
        return LinearRegression(featuresCol="features", labelCol=LABEL, fitIntercept=True,
                                regParam=0.0, elasticNetParam=0.0, solver="normal")
    if model == "forest":
        return RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=20,
                                     maxDepth=5, maxBins=32, bootstrap=True, seed=seed)
    raise ValueError("model must be 'tree', 'linear' or 'forest'")


def fit_demand(train: DataFrame, model: str = "tree") -> PipelineModel:
    """Fit one global model on all training rows.

    Trees sample rows by their place in the partitions, so the rows are first
    put into an order, and a number of partitions, that depend on the rows alone
    and not on how they were read.
    """
    if model != "linear":
        columns = [LABEL, *FEATURES]
        tasks = max(LEAST_TASKS, -(-train.count() // TRAIN_ROWS))
        train = train.select(columns).repartition(tasks, *columns).sortWithinPartitions(*columns)
    return Pipeline(stages=[assemble_features(), make_regressor(model)]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows with a ``prediction`` column."""
    return model.transform(rows).drop("features")


def regression_metrics(scored: DataFrame, group: Iterable[str] = ()) -> DataFrame:
    """RMSE and MAE of ``prediction`` against the label, in one pass."""
    e = F.col(LABEL) - F.col("prediction")
    return scored.groupBy(*group).agg(F.sqrt(F.avg(e * e)).alias("rmse"),
                                      F.avg(F.abs(e)).alias("mae"))


def _prepared(spark: SparkSession, tables_dir: str, start: str, end: str,
              cutoff: str) -> tuple[DataFrame, DataFrame]:
    table = usable(demand_table(read_table(spark, tables_dir, "promo_weekly"), start, end, cutoff))
    train, test = split_by_period(table, cutoff)
    return train.persist(StorageLevel.MEMORY_AND_DISK), test


def forecast_demand(promo: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    cutoff: str = DEFAULT_CUTOFF, model: str = "tree") -> DataFrame:
    """Long-form actual and predicted quantity for the test rows:
    ``measure, productgroup, product, item, yearweek, sales``."""
    table = usable(demand_table(promo, start, end, cutoff))
    train, test = split_by_period(table, cutoff)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    fitted = fit_demand(train, model)
    train.unpersist()
    return stack_measures(score(fitted, test), ID_COLUMNS, MEASURES)


def demand_features(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The typed feature and label table with the split label."""
    return demand_table(read_table(spark, tables_dir, "promo_weekly"), start, end, cutoff)


DEMAND_FEATURES_SQL = """
SELECT regionid, productgroup, product, item, yearweek, TRY_CAST(trim(week) AS DOUBLE) AS week,
       CAST(qty AS DOUBLE) AS qty, CAST(pro_percent AS DOUBLE) AS pro_percent,
       CASE WHEN promotion = 'Y' THEN 1 ELSE 0 END AS promotioncode,
       CASE WHEN holiday = 'Y' THEN 1 ELSE 0 END AS holidaycode,
       CASE WHEN yearweek <= '201630' THEN 'train' ELSE 'test' END AS split
FROM promo_weekly WHERE yearweek BETWEEN '201501' AND '201652'
"""


def demand_forecast_tree(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Regression-tree forecast of the test period, in long form."""
    return forecast_demand(read_table(spark, tables_dir, "promo_weekly"), start, end, cutoff, "tree")


def demand_forecast_forest(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Random-forest forecast of the test period, in long form."""
    return forecast_demand(read_table(spark, tables_dir, "promo_weekly"), start, end, cutoff,
                           "forest")


def train_demand_tree(promo: DataFrame, path: str, start: str = DEFAULT_START,
                      cutoff: str = DEFAULT_CUTOFF) -> None:
    """Fit the demand tree on the rows of ``start..cutoff`` and save it to ``path``."""
    fit_demand(usable(demand_table(promo, start, cutoff, cutoff)), "tree").write().save(path)


def score_demand(promo: DataFrame, path: str, after: str = DEFAULT_END) -> DataFrame:
    """Predict the rows later than ``after`` with the model saved at ``path``.
    Rows without a discount or a readable week get no prediction."""
    new = promo.where(F.col("yearweek") > after).select(
        "regionid", *ID_COLUMNS, F.col("pro_percent").cast("double").alias("pro_percent"),
        number_text("week").try_cast("double").alias("week"),
        flag_code("holiday").cast("double").alias("holidaycode"))
    known = F.col("pro_percent").isNotNull() & F.col("week").isNotNull()
    scored = score(PipelineModel.load(path),
                   new.withColumn("known", known).fillna(0.0, ["pro_percent", "week"]))
    return scored.select("regionid", *ID_COLUMNS,
                         F.when(F.col("known"), F.col("prediction")).alias("prediction"))


def score_new_demand(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Train and save the demand tree, then load it to score later weeks."""
    promo = read_table(spark, tables_dir, "promo_weekly")
    path = path or work_dir(spark, "demand-model")
    train_demand_tree(promo, path)
    return score_demand(promo, path)


def compare_models(train: DataFrame, test: DataFrame,
                   models: Iterable[str] = ("tree", "linear", "forest")) -> DataFrame:
    """RMSE and MAE of each model on the same split, one row per model.
    The test rows are read once and get a prediction from every model."""
    scored, found = test, []
    for name in models:
        scored = score(fit_demand(train, name), scored).withColumnRenamed("prediction", f"by_{name}")
        found.append(F.struct(F.lit(name).alias("model"), F.col(f"by_{name}").alias("prediction")))
    rows = scored.select(LABEL, F.explode(F.array(*found)).alias("found"))
    return regression_metrics(rows.select(LABEL, "found.*"), ["model"])


def model_comparison(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Test errors of the tree, linear and forest models."""
    train, test = _prepared(spark, tables_dir, start, end, cutoff)
    out = compare_models(train, test)
    train.unpersist()
    return out


def linear_coefficients(train: DataFrame) -> DataFrame:
    """Ordinary least-squares intercept and coefficients, one row per term."""
    fitted = fit_demand(train, "linear").stages[-1]
    rows = [("intercept", float(fitted.intercept))]
    rows += [(f, float(c)) for f, c in zip(FEATURES, fitted.coefficients.toArray())]
    return train.sparkSession.createDataFrame(rows, "term string, coefficient double")


def linear_demand_coefficients(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                               cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Least-squares demand coefficients on the training rows."""
    train, _ = _prepared(spark, tables_dir, start, DEFAULT_END, cutoff)
    out = linear_coefficients(train)
    train.unpersist()
    return out


def describe_tree(spark: SparkSession, model: PipelineModel, path: str) -> DataFrame:
    """One row per node of a fitted tree: id, prediction, impurity, gain,
    children (-1 for a leaf) and the split's feature and threshold.

    The model is saved to ``path`` (a shared folder) and its node table, which
    Spark stores as Parquet, is read back."""
    tree = model.stages[-1]
    tree.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    names = F.array(*[F.lit(f) for f in FEATURES])
    leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").cast("int").alias("node_id"),
        leaf.alias("is_leaf"),
        F.col("prediction"),
        F.col("impurity"),
        F.when(~leaf, F.col("gain")).alias("gain"),
        F.col("leftChild").cast("int").alias("left_child"),
        F.col("rightChild").cast("int").alias("right_child"),
        F.when(~leaf, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~leaf, F.element_at(F.col("split.leftCategoriesOrThreshold"), 1)).alias("threshold"),
    )


def tree_structure(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The learned splits and leaf values of the demand tree."""
    train, _ = _prepared(spark, tables_dir, start, end, cutoff)
    model = fit_demand(train, "tree")
    train.unpersist()
    return describe_tree(spark, model, work_dir(spark, "demand-tree"))


def forecast_order(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Test-period rows globally ordered by period for reporting."""
    table = demand_table(read_table(spark, tables_dir, "promo_weekly"), start, end, cutoff)
    test = table.where(F.col("split") == "test").select("regionid", "item", "yearweek", "qty")
    return order_by_period(test, "yearweek", "regionid", "item", "qty")


FORECAST_ORDER_SQL = """
SELECT regionid, item, yearweek, CAST(qty AS DOUBLE) AS qty FROM promo_weekly
WHERE yearweek BETWEEN '201631' AND '201652'
ORDER BY yearweek NULLS FIRST, regionid NULLS FIRST, item NULLS FIRST, qty NULLS FIRST
"""
