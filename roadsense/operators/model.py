"""The road-closure classifier: a Spark ML pipeline of fills, encoding and boosted trees.

The saved pipeline holds every fitted piece needed to score raw feature rows:
training fill values (a SQL stage), alphabetical category indexes, one-hot
encoding that maps unseen categories to all zeros, the assembler and the
boosted trees.  Oversampling happens outside the pipeline, so scoring never
oversamples.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields
from itertools import zip_longest

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

from roadsense.operators import oversample
from roadsense.operators.features import CATEGORICAL, FEATURES, KEYS, LABEL, NUMERIC, first_by_hash, known_fills, require_columns

FILLED = "f_"
INDEXED = "i_"
ONEHOT = "o_"
SCORE_TEMP = ["features", "rawPrediction", "probability", "prediction"]
# Part of a saved model's key: raise it when the same rows and settings give another model.
FIT_VERSION = 3


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree settings; the defaults keep training quick on a cluster."""
    max_iter: int = 100
    max_depth: int = 2
    step_size: float = 0.1
    subsampling_rate: float = 0.5
    feature_subset: str = "0.3"
    min_instances: int = 20
    max_bins: int = 32
    seed: int = 42
    oversample: bool = True
    weight_positives: bool = True
    neighbours: int = 5
    # Labelled rows that are oversampled and fit the trees at most, chosen by the seeded hash of
    # their key.  Fill values and categories always come from all training rows.
    max_rows: int = 50_000

    def described(self) -> str:
        """The settings that differ from the defaults, or that there are none."""
        changed = [f"{f.name}={getattr(self, f.name)}" for f in fields(self) if getattr(self, f.name) != f.default]
        return ", ".join(changed) or "defaults"


# The original training preset: 500 trees of depth 8 at rate 0.05.
REFERENCE_PARAMS = ModelParams(max_iter=500, max_depth=8, step_size=0.05, subsampling_rate=0.8, feature_subset="0.8",
                               min_instances=1)


def _sql_text(value: str) -> str:
    """A SQL expression for an arbitrary string, immune to quoting."""
    return f"decode(unhex('{value.encode('utf-8').hex()}'), 'UTF-8')"


def fill_stage(fills: dict[str, str | None]) -> SQLTransformer:
    """SQL stage adding ``f_<feature>`` columns with missing values filled."""
    parts = []
    for c in CATEGORICAL:
        v = fills.get(c)
        parts.append(f"coalesce(`{c}`, {_sql_text(v)}) AS `{FILLED}{c}`" if v is not None
                     else f"`{c}` AS `{FILLED}{c}`")
    for c in NUMERIC:
        v = fills.get(c)
        expr = f"CAST(`{c}` AS DOUBLE)"
        if v is not None:
            expr = f"coalesce({expr}, CAST('{float(v)!r}' AS DOUBLE))"
        parts.append(f"{expr} AS `{FILLED}{c}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def encoding_stages():
    """Alphabetical indexes (unseen values get the extra last index), one-hot
    blocks that drop that last slot so unseen values encode as all zeros, and
    the assembler: one-hot blocks first, then the filled numerics."""
    indexer = StringIndexer(inputCols=[FILLED + c for c in CATEGORICAL],
                            outputCols=[INDEXED + c for c in CATEGORICAL],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[INDEXED + c for c in CATEGORICAL],
                           outputCols=[ONEHOT + c for c in CATEGORICAL], dropLast=True)
    assembler = VectorAssembler(inputCols=[ONEHOT + c for c in CATEGORICAL] + [FILLED + c for c in NUMERIC],
                                outputCol="features", handleInvalid="keep")
    return indexer, onehot, assembler


def category_names(train: DataFrame) -> DataFrame:
    """feature: the encoded name of every category in the training rows."""
    long = train.select(*CATEGORICAL).unpivot([], CATEGORICAL, "column", "value").where("value is not null")
    return long.distinct().select(F.concat(F.lit("cat__"), "column", F.lit("_"), "value").alias("feature"))


@dataclass
class TrainedModel:
    """``encoded_names`` are the features that the trees see, ``categories`` names all categories in training."""

    pipeline: PipelineModel
    encoded_names: list[str]
    categories: DataFrame
    fills: dict[str, str | None]
    class_counts: dict[str, int] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        return [r.feature for r in self.categories.orderBy("feature").collect()] + [f"num__{c}" for c in NUMERIC]


def feature_names(labels: list[list[str]]) -> list[str]:
    names = []
    for c, values in zip(CATEGORICAL, labels, strict=True):
        names += [f"cat__{c}_{v}" for v in values]
    return names + [f"num__{c}" for c in NUMERIC]


@dataclass
class TrainingSet:
    rows: DataFrame
    labels: list[list[str]]
    fills: dict[str, str | None]
    counts: dict[str, int]
    minority_label: float


def training_set(train: DataFrame, params: ModelParams = ModelParams(), chosen: DataFrame | None = None) -> TrainingSet:
    """Fit fills on ``train``, encode its rows and oversample the minority class.

    ``rows`` holds ``features``, ``label`` and ``synthetic`` (true for the
    interpolated rows); hold-out rows never reach this function.  With
    ``chosen``, only these of the training rows are encoded and oversampled.
    """
    require_columns(train, FEATURES + [LABEL], "training data")
    fills = known_fills(train)
    chosen = train if chosen is None else chosen
    indexer, onehot, assembler = encoding_stages()
    prep = Pipeline(stages=[fill_stage(fills), indexer, onehot, assembler]).fit(chosen)
    labels = [list(values) for values in prep.stages[1].labelsArray]
    encoded = prep.transform(chosen).withColumn("label", F.col(LABEL).cast("double"))
    counts = {r[0]: r[1] for r in encoded.groupBy("label").count().collect()}
    neg, pos = counts.get(0.0, 0), counts.get(1.0, 0)
    minority_label = 1.0 if pos <= neg else 0.0
    rows = encoded.select("features", "label", F.lit(False).alias("synthetic"))
    synthetic_n = 0
    if params.oversample and min(neg, pos) >= 2:
        cats = [INDEXED + c for c in CATEGORICAL]
        nums = [FILLED + c for c in NUMERIC]
        minority = oversample.rank_minority(encoded.where(F.col("label") == minority_label), KEYS, params.seed)
        minority = minority.select("_rank", *cats, *nums).checkpoint(eager=True)
        nbrs = oversample.minority_neighbours(minority, cats, nums, params.neighbours).checkpoint(eager=True)
        synthetic_n = oversample.smote_counts(max(neg, pos), min(neg, pos))
        synth = oversample.synthetic_rows(minority, nbrs, synthetic_n, cats, nums, [len(values) for values in labels], params.seed)
        rows = rows.unionByName(synth.select("features", F.lit(minority_label).alias("label"),
                                             F.lit(True).alias("synthetic")))
    return TrainingSet(rows, labels, fills, {"negatives": int(neg), "positives": int(pos), "synthetic": int(synthetic_n)},
                       minority_label)


def by_value(features: str) -> Column:
    """The vectors without the note that one-hot columns are categories.

    Trees cut the value of a category to a whole number, which would lose what interpolated rows hold.
    """
    return F.col(features).alias(features, metadata={"ml_attr": {}})


def splittable(rows: DataFrame, labels: list[list[str]], least: int) -> tuple[list[int], list[list[str]]]:
    """Places and values of the encoded categories that ``least`` rows have.

    No tree can split on the others, as one side would get too few rows.  Each column keeps one value at least.
    """
    held = rows.select(Summarizer.metrics("numNonZeros").summary(F.col("features")).alias("s")).first().s.numNonZeros.toArray()
    places, kept, start = [], [], 0
    for values in labels:
        own = [i for i in range(len(values)) if held[start + i] >= least] or list(range(len(values)))[:1]
        places += [start + i for i in own]
        kept.append([values[i] for i in own])
        start += len(values)
    return places + list(range(start, start + len(NUMERIC))), kept


def fit_closure_model(train: DataFrame, params: ModelParams = ModelParams()) -> TrainedModel:
    """Oversample, weight positives by negatives/positives and fit the boosted trees.

    The trees get only the categories that they can split on.  So their number follows from ``max_rows``, however
    many junctions a city has, and the others encode as all zeros, which changes no prediction.
    ``train`` is read several times.
    """
    spark = train.sparkSession
    # The limit leaves one partition; all cores share the rows again after it.
    tasks = spark.sparkContext.defaultParallelism
    chosen = first_by_hash(train, KEYS, params.max_rows, params.seed + 1).repartition(tasks, *KEYS)
    ts = training_set(train, params, chosen.checkpoint(eager=True))
    neg, pos = ts.counts["negatives"], ts.counts["positives"]
    ratio = (neg / pos) if pos else 1.0
    weight = F.lit(1.0)
    if params.weight_positives:
        weight = F.when(F.col("label") == 1.0, F.lit(float(ratio))).otherwise(F.lit(1.0))
    rows = ts.rows.select(by_value("features"), "label", weight.alias("weight")).repartition(tasks).checkpoint(eager=True)
    places, labels = splittable(rows, ts.labels, params.min_instances)
    rows = VectorSlicer(inputCol="features", outputCol="seen", indices=places).transform(rows)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                        maxIter=params.max_iter, maxDepth=params.max_depth, stepSize=params.step_size,
                        subsamplingRate=params.subsampling_rate, featureSubsetStrategy=params.feature_subset,
                        maxBins=params.max_bins, minInstancesPerNode=params.min_instances, seed=params.seed, lossType="logistic")
    booster = gbt.fit(rows.select(by_value("seen").alias("features"), "label", "weight"))
    filled = ", ".join([f"{FILLED}{c} string" for c in CATEGORICAL] + [f"{FILLED}{c} double" for c in NUMERIC])
    seen = spark.createDataFrame([(*values, *[0.0] * len(NUMERIC)) for values in zip_longest(*labels)], filled)
    encoding = Pipeline(stages=list(encoding_stages())).fit(seen)
    return TrainedModel(PipelineModel(stages=[fill_stage(ts.fills), *encoding.stages, booster]), feature_names(labels), category_names(train), ts.fills, ts.counts)


def score(pipeline: PipelineModel, rows: DataFrame, out: str = "closure_probability") -> DataFrame:
    """Append the positive-class probability; every input column is kept."""
    require_columns(rows, FEATURES, "scoring input")
    scored = pipeline.transform(rows)
    temp = SCORE_TEMP + [c for c in scored.columns if c.startswith((FILLED, INDEXED, ONEHOT))]
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(*[c for c in temp if c in scored.columns])


def importance_table(trained: TrainedModel) -> DataFrame:
    """Normalised importance of every encoded feature; categories that no tree can split on have none."""
    imp = trained.pipeline.stages[-1].featureImportances.toArray()
    spark = trained.categories.sparkSession
    seen = spark.createDataFrame([(n, float(v)) for n, v in zip(trained.encoded_names, imp, strict=True)], "feature string, importance double")
    every = trained.categories.unionByName(spark.createDataFrame([(f"num__{c}",) for c in NUMERIC], "feature string"))
    return every.join(F.broadcast(seen), "feature", "left").select("feature", F.coalesce("importance", F.lit(0.0)).alias("importance"))
