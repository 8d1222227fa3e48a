"""Class-weighted gradient-boosted trees: training, scoring, persistence and inspection.

A model is a three-stage MLlib pipeline: numeric imputation, categorical encoding and the tree ensemble.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial
from typing import Any, Literal, NamedTuple

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasWeightCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import StringType, StructType

from tillwatch.functions.metrics import class_counts
from tillwatch.functions.numbers import hash_fraction
from tillwatch.models.encoding import CategoryEncoder, CategoryEncoderModel
from tillwatch.models.imputation import ImputationStats, ImputerModel, MedianImputer
from tillwatch.models.stages import Stage, param
from tillwatch.operators.payments import columns_of_type
from tillwatch.schema import ID, LABEL, MERCHANT, SCORE, TIME
from tillwatch.session import run_concurrently
from tillwatch.sources.filesystem import publishing, require_path
from tillwatch.sources.scratch import checkpoint

NON_PREDICTOR_COLUMNS = (ID, TIME, LABEL, MERCHANT, "merchant_register_date")

INPUTS = "_inputs"

_NUMBERS = "_numbers"
_CODES = "_codes"
_WEIGHT = "_weight"
_LOW_SENTINEL = -1e30


@dataclass(frozen=True)
class FittingRows:
    """How the training data is sampled and partitioned. Both affect the fitted model.

    Training makes thousands of passes, so the data is downsampled to about ``max_rows``; None disables
    sampling. Rows are sampled by a hash of their id, with up to half of the sample reserved for the minority
    class. MLlib samples by row position, so the partition count is derived from these settings alone.
    """

    max_rows: int | None = 100_000
    rows_per_partition: int = 25_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the ensemble and its trees.

    ``min_leaf_rows`` prevents a leaf from overfitting to a few heavily weighted frauds.
    ``predictor_share`` is the fraction of predictors considered at each split. MLlib trees reject missing
    values, so ``missing`` selects an imputation strategy: ``median`` uses the training median plus a missing
    indicator; ``lowest`` uses a low sentinel, which avoids computing medians but means a split can only
    group missing values with low ones.
    """

    rounds: int = 500
    depth: int = 6
    learning_rate: float = 0.05
    seed: int = 42
    bins: int = 32
    min_leaf_rows: int = 20
    predictor_share: float = 1.0
    fitting: FittingRows = FittingRows()
    missing: Literal["median", "lowest"] = "median"


class ClassBalance(NamedTuple):
    """The total row count and fraud count of a training set."""

    payments: int
    frauds: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassBalance":
        """Count the total and fraudulent rows."""
        return cls(*df.agg(*class_counts()).first())

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.frauds < self.payments

    @property
    def fraud_weight(self) -> float:
        """The weight per fraud that gives both classes the same total weight."""
        return (self.payments - self.frauds) / max(self.frauds, 1)

    def weight(self, sampled: "ClassBalance | None" = None) -> Column:
        """Return each row's training weight, scaled to preserve class totals if ``sampled`` counts are given."""
        sampled = sampled or self
        legitimate_weight = (self.payments - self.frauds) / max(
            sampled.payments - sampled.frauds, 1
        )
        return when(
            col(LABEL) == 1, legitimate_weight * sampled.fraud_weight
        ).otherwise(legitimate_weight)


class BoostedTrees(Stage, Estimator, HasInputCols, HasOutputCol, HasWeightCol):
    """Fits trees to the arrays in ``inputCols``. The Params mirror ``BoostingSettings`` and ``FittingRows``.

    By default, classes are weighted equally and sampled rows are reweighted to represent the full dataset.
    Setting ``weightCol`` leaves sampling to the caller: all rows with a positive weight are used as is.
    """

    predictors = param("predictors", "the columns that the inputs stem from")
    rounds = param("rounds", "the number of trees")
    depth = param("depth", "the greatest depth of a tree")
    learning_rate = param("learning_rate", "the weight of each tree after the first")
    seed = param("seed", "the seed of MLlib's sampling")
    bins = param("bins", "the number of bins per input")
    min_leaf_rows = param("min_leaf_rows", "the fewest rows in a leaf")
    predictor_share = param(
        "predictor_share", "the share of the inputs that a split chooses among"
    )
    max_rows = param("max_rows", "about how many rows are fitted at most; None for all")
    rows_per_partition = param("rows_per_partition", "the fitted rows per partition")

    def __init__(self, **kwargs: Any):
        super().__init__(**kwargs)
        defaults = {
            parameter.name: value
            for parameter, value in self.params_of(BoostingSettings()).items()
        }
        self._setDefault(**defaults, predictors=[], outputCol=SCORE)

    def params_of(self, settings: BoostingSettings) -> dict[Param, Any]:
        """Convert the settings to a param map for ``fit`` and ``copy``."""
        values = asdict(settings) | asdict(settings.fitting)
        return {
            self.getParam(name): value
            for name, value in values.items()
            if self.hasParam(name)
        }

    def fit_balanced(self, df: DataFrame, balance: ClassBalance) -> "BoostedTreesModel":
        """Fit using precomputed class counts. Equivalent to ``fit`` without a ``weightCol``."""
        return self._boost(self._examples(df, balance), df)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict[Param, Any]]
    ) -> Iterator[tuple[int, Model]]:
        """Fit one model per param map concurrently, counting classes once and reusing identical samples."""
        estimators = [self.copy(params) for params in paramMaps]
        fit_tasks, samples, balance = [], {}, None
        for estimator in estimators:
            if estimator.isSet(estimator.weightCol):
                fit_tasks.append(partial(estimator.fit, dataset))
                continue
            if (
                sample_key := (estimator._fitting(), *estimator.getInputCols())
            ) not in samples:
                balance = balance or training_balance(dataset)
                samples[sample_key] = estimator._examples(dataset, balance)
            fit_tasks.append(partial(estimator._boost, samples[sample_key], dataset))
        return enumerate(run_concurrently(dataset.sparkSession, *fit_tasks))

    def _examples(self, df: DataFrame, balance: ClassBalance) -> DataFrame:
        sampled = sample_training_rows(df, balance, self._fitting())
        examples = partition_for_training(
            sampled.select(ID, LABEL, _feature_vector(self)), balance, self._fitting()
        )
        return examples.withColumn(
            _WEIGHT,
            balance.weight(None if sampled is df else ClassBalance.of(examples)),
        )

    def _fit(self, df: DataFrame) -> "BoostedTreesModel":
        if not self.isSet(self.weightCol):
            return self.fit_balanced(df, training_balance(df))
        weight = col(self.getWeightCol())
        examples = df.filter(weight > 0).select(
            ID, LABEL, _feature_vector(self), weight.alias(_WEIGHT)
        )
        no_sampling = replace(self._fitting(), max_rows=None)
        return self._boost(
            partition_for_training(examples, training_balance(examples), no_sampling),
            df,
        )

    def _fitting(self) -> FittingRows:
        return FittingRows(
            *(self.getOrDefault(field.name) for field in fields(FittingRows))
        )

    def _boost(self, examples: DataFrame, source_df: DataFrame) -> "BoostedTreesModel":
        get_param = self.getOrDefault
        classifier = GBTClassifier(
            featuresCol=INPUTS,
            labelCol=LABEL,
            weightCol=_WEIGHT,
            maxIter=get_param(self.rounds),
            maxDepth=get_param(self.depth),
            stepSize=get_param(self.learning_rate),
            seed=get_param(self.seed),
            maxBins=get_param(self.bins),
            minInstancesPerNode=get_param(self.min_leaf_rows),
            featureSubsetStrategy=str(float(get_param(self.predictor_share))),
        )
        schema = source_df.select(*get_param(self.predictors)).schema.jsonValue()
        return self._copyValues(
            BoostedTreesModel(classifier.fit(examples), schema=schema)
        )


class BoostedTreesModel(Stage, Model, HasInputCols, HasOutputCol):
    """Replaces the ``inputCols`` with the fraud probability in ``outputCol``."""

    schema = param("schema", "the names and types of the predictors")

    def __init__(self, trees: GBTClassificationModel | None = None, **kwargs: Any):
        super().__init__(**kwargs)
        self.trees = trees

    def with_inputs(self, prepared_df: DataFrame) -> DataFrame:
        """Replace the ``inputCols`` with the assembled feature vector."""
        return prepared_df.withColumn(INPUTS, _feature_vector(self)).drop(
            *self.getInputCols()
        )

    def save_files(self, path: str) -> None:
        self.trees.save(f"{path}/trees")

    def load_files(self, spark: SparkSession, path: str) -> None:
        self.trees = GBTClassificationModel.load(f"{path}/trees")

    def _transform(self, prepared_df: DataFrame) -> DataFrame:
        return with_probability(
            self.trees, self.with_inputs(prepared_df), self.getOutputCol()
        ).drop(INPUTS)


class Preparation(NamedTuple):
    """The fitted preprocessing stages. Models trained on the same data can share them."""

    imputer: ImputerModel
    encoder: CategoryEncoderModel

    @property
    def predictors(self) -> list[str]:
        """The input columns: numeric first, then categorical."""
        return [name for stage in self for name in stage.getInputCols()]

    def only(self, predictors: Sequence[str]) -> "Preparation":
        """Return copies of the stages restricted to the given predictors."""
        input_cols = (
            [name for name in stage.getInputCols() if name in predictors]
            for stage in self
        )
        return Preparation(
            *(
                stage.copy({stage.inputCols: names})
                for stage, names in zip(self, input_cols)
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add both feature arrays. Imputation runs first so the encoder's joins carry one column, not dozens."""
        return self.encoder.transform(self.imputer.transform(df))


@dataclass(frozen=True, eq=False)
class FraudModel:
    """A fitted ``fraud_pipeline`` with named accessors for its stages."""

    pipeline: PipelineModel

    @property
    def preparation(self) -> Preparation:
        """The fitted imputer and encoder."""
        return Preparation(*self.pipeline.stages[:-1])

    @property
    def trees(self) -> GBTClassificationModel:
        """The underlying MLlib model."""
        return self.pipeline.stages[-1].trees

    @property
    def schema(self) -> StructType:
        """The schema of the predictor columns."""
        return StructType.fromJson(self.pipeline.stages[-1].getOrDefault("schema"))

    @property
    def predictors(self) -> list[str]:
        """The input columns in model order: numeric first, then categorical."""
        return self.preparation.predictors

    @property
    def sources(self) -> list[str]:
        """The source predictor for each element of the feature vector."""
        return [
            *self.preparation.imputer.sources(),
            *self.preparation.encoder.getInputCols(),
        ]

    def score(
        self, df: DataFrame, into: str = SCORE, leaves: str | None = None
    ) -> DataFrame:
        """Add the fraud probability to a batch or streaming DataFrame. Requires no label and drops no rows.

        ``leaves`` names an optional output column for the row's leaf index in each tree.
        """
        if not leaves:
            return self.pipeline.transform(
                df, {self.pipeline.stages[-1].outputCol: into}
            )
        scored = with_probability(
            self.trees.copy({self.trees.leafCol: leaves}), self._with_inputs(df), into
        )
        return scored.withColumn(leaves, vector_to_array(leaves)).drop(INPUTS)

    def score_in_stages(self, df: DataFrame, rounds: Sequence[int]) -> DataFrame:
        """Return staged predictions: one copy of each row per n in ``rounds``, scored by the first n trees."""
        scored = self._with_inputs(df)
        for num_trees in rounds:
            scored = with_probability(
                _truncate_ensemble(self.trees, num_trees), scored, f"_after_{num_trees}"
            )
        scores_by_round = map_from_arrays(
            lit(list(rounds)), array(*[f"_after_{n}" for n in rounds])
        )
        return scored.select(
            *df.columns, explode(scores_by_round).alias("rounds", SCORE)
        )

    def importances(self) -> dict[str, float]:
        """Return each predictor's share of the total split gain, including that of its missing indicator."""
        totals = dict.fromkeys(self.predictors, 0.0)
        for name, importance in zip(
            self.sources, self.trees.featureImportances.toArray().tolist()
        ):
            totals[name] += importance
        return totals

    def save(self, path: str) -> None:
        """Save all stages atomically. The output can be loaded for scoring with plain ``PipelineModel.load``."""
        spark = self.preparation.encoder.encoding.codes.sparkSession
        with publishing(spark, path) as staging_path:
            self.pipeline.write().session(spark).save(staging_path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load a saved model."""
        require_path(spark, f"{path}/stages", "saved model")
        return cls(PipelineModel.load(path))

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        return self.pipeline.stages[-1].with_inputs(self.preparation.transform(df))


def score_models(models: Mapping[str, FraudModel], df: DataFrame) -> DataFrame:
    """Add a score column named after each model. Shared preprocessing stages are applied only once."""
    names_by_preprocessing: dict[Preparation, list[str]] = {}
    for name, model in models.items():
        names_by_preprocessing.setdefault(model.preparation, []).append(name)
    for names in names_by_preprocessing.values():
        df = models[names[0]]._with_inputs(df)
        for name in names:
            df = with_probability(models[name].trees, df, name)
        df = df.drop(INPUTS)
    return df


def select_predictors(features: DataFrame) -> list[str]:
    """Every column of a feature table that a model may learn from."""
    return [name for name in features.columns if name not in NON_PREDICTOR_COLUMNS]


def fraud_pipeline(
    features: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    predictors: Sequence[str] | None = None,
) -> Pipeline:
    """Build an unfitted pipeline from the schema of ``features`` without reading any data."""
    predictors = predictors or select_predictors(features)
    string_cols = columns_of_type(features.select(*predictors), StringType)
    numeric_cols = [name for name in predictors if name not in string_cols]
    imputers = {
        "median": MedianImputer,
        "lowest": partial(
            ImputerModel,
            fills=dict.fromkeys(numeric_cols, ImputationStats(_LOW_SENTINEL)),
        ),
    }
    imputer = imputers[settings.missing](inputCols=numeric_cols, outputCol=_NUMBERS)
    encoder = CategoryEncoder(inputCols=string_cols, outputCol=_CODES)
    return Pipeline(
        stages=[
            imputer,
            encoder,
            _build_estimator(settings, numeric_cols + string_cols),
        ]
    )


def fit_preprocessing(
    train_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    predictors: Sequence[str] | None = None,
    level_counts: DataFrame | None = None,
) -> Preparation:
    """Fit the imputer and encoder concurrently on all rows, reusing precomputed ``level_counts`` if given."""
    imputer, encoder, _ = fraud_pipeline(train_df, settings, predictors).getStages()
    fitted_stages = run_concurrently(
        train_df.sparkSession,
        lambda: Pipeline(stages=[imputer]).fit(train_df).stages[0],
        lambda: (
            encoder.fit(train_df)
            if level_counts is None
            else encoder.fit_counted(level_counts)
        ),
    )
    return Preparation(*fitted_stages)


def train_model(
    train_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    predictors: Sequence[str] | None = None,
    preprocessing: Preparation | None = None,
    weight_col: str | None = None,
) -> FraudModel:
    """Train the same model as ``fraud_pipeline``, running independent steps concurrently.

    The imputer, encoder and class weights are fitted on all rows. The trees are fitted on the sample defined
    by ``FittingRows`` or, if ``weight_col`` is given, on the rows with a positive weight.
    """
    predictors = predictors or [
        name for name in select_predictors(train_df) if name != weight_col
    ]
    balance, preprocessing = run_concurrently(
        train_df.sparkSession,
        lambda: None if weight_col else training_balance(train_df),
        lambda: preprocessing or fit_preprocessing(train_df, settings, predictors),
    )
    preprocessing = preprocessing.only(predictors)
    gbt = _build_estimator(settings, preprocessing.predictors)
    prepared_df = preprocessing.transform(train_df)
    trees = (
        gbt.fit(prepared_df, {gbt.weightCol: weight_col})
        if weight_col
        else gbt.fit_balanced(prepared_df, balance)
    )
    return FraudModel(PipelineModel([*preprocessing, trees]))


def training_balance(train_df: DataFrame) -> ClassBalance:
    """Return the class balance of the training data, raising ``ValueError`` if either class is absent."""
    balance = ClassBalance.of(train_df)
    if not balance.has_both_classes:
        raise ValueError(
            f"training needs both fraudulent and legitimate payments, got {balance}"
        )
    return balance


def sample_training_rows(
    train_df: DataFrame, balance: ClassBalance, sampling: FittingRows
) -> DataFrame:
    """Return a deterministic stratified sample of about ``max_rows`` rows, or all rows if within the limit."""
    if sampling.max_rows is None or balance.payments <= sampling.max_rows:
        return train_df
    legitimate = balance.payments - balance.frauds
    frauds = min(
        balance.frauds, max(sampling.max_rows / 2, sampling.max_rows - legitimate)
    )
    fraction = when(col(LABEL) == 1, frauds / balance.frauds).otherwise(
        (sampling.max_rows - frauds) / legitimate
    )
    return train_df.filter(hash_fraction(ID) < fraction)


def partition_for_training(
    examples: DataFrame, balance: ClassBalance, sampling: FittingRows
) -> DataFrame:
    """Repartition and sort the rows by id, then checkpoint them.

    MLlib samples by row position. Deterministic partitioning makes the model independent of the input's
    storage layout and lets a lost partition be recomputed exactly.
    """
    num_rows = min(balance.payments, sampling.max_rows or balance.payments)
    num_partitions = math.ceil(num_rows / sampling.rows_per_partition)
    return checkpoint(examples.repartition(num_partitions, ID).sortWithinPartitions(ID))


def with_probability(
    classifier: ProbabilisticClassificationModel, df: DataFrame, into: str
) -> DataFrame:
    """Add a fitted MLlib classifier's fraud probability, omitting its other prediction columns."""
    output_params = {
        classifier.probabilityCol: "_probabilities",
        classifier.rawPredictionCol: "",
        classifier.predictionCol: "",
    }
    scored = classifier.transform(df, output_params)
    return scored.withColumn(into, vector_to_array("_probabilities")[1]).drop(
        "_probabilities"
    )


def _build_estimator(settings: BoostingSettings, predictors: list[str]) -> BoostedTrees:
    estimator = BoostedTrees(inputCols=[_NUMBERS, _CODES], predictors=predictors)
    return estimator.copy(estimator.params_of(settings))


def _feature_vector(stage: HasInputCols) -> Column:
    return array_to_vector(concat(*stage.getInputCols())).alias(INPUTS)


def _truncate_ensemble(
    trees: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Build a model from the first ``num_trees`` trees. This is only possible through MLlib's Java API."""
    jvm = SparkSession.active()._jvm
    java_model = trees._java_obj
    trees_and_weights = (
        java_model.trees()[:num_trees],
        java_model.treeWeights()[:num_trees],
    )
    truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        trees.uid, *trees_and_weights
    )
    return GBTClassificationModel(truncated).setFeaturesCol(INPUTS)
