"""The headline topic classifier: one Spark ML pipeline model.

Tokenizer -> StopWordsRemover -> HashingTF -> IDF -> StringIndexer ->
LogisticRegression, fitted on the training side of the title-hash split and
saved as one ``PipelineModel`` that scoring jobs load.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import (IDF, CountVectorizerModel, ElementwiseProduct, IDFModel, IndexToString, StringIndexer,
                                StringIndexerModel)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.operators.features import NUM_FEATURES, hasher, sparse_entries, stop_word_remover, tokenizer


#: MB of training rows that the optimizer takes at once.  Each such block also costs as much as there are coefficients.
BLOCK_MB = 16


@dataclass(frozen=True)
class ClassifierConfig:
    """Training settings: no regularization, up to 100 iterations, tolerance 1e-6."""

    num_features: int = NUM_FEATURES
    max_iter: int = 100
    reg_param: float = 0.0
    elastic_net: float = 0.0
    tol: float = 1e-6
    family: str = "auto"
    # Arabic normalization before tokenizing (off: titles are tokenized as written).
    normalize: bool = False


def featurizer(stop_words: list, config: ClassifierConfig = ClassifierConfig()) -> Pipeline:
    """(Normalization) -> tokens -> stop-word removal -> hashed counts -> IDF weights.

    With ``config.normalize`` the titles and the stop words are normalized
    the same way, and the normalization is saved inside the model as a SQL
    stage, so scoring jobs apply it without extra code.
    """
    pre = []
    text = "title"
    if config.normalize:
        from pyspark.ml.feature import SQLTransformer

        from khabar.functions.text import normalize_arabic_sql

        pre = [SQLTransformer(statement=f"SELECT *, {normalize_arabic_sql('title')} AS norm_title FROM __THIS__")]
        text = "norm_title"
        stop_words = normalized_words(stop_words)
    return Pipeline(stages=pre + [
        tokenizer(text, "tokens"),
        stop_word_remover(stop_words, "tokens", "filtered"),
        hasher("filtered", "raw_features", config.num_features),
        IDF(inputCol="raw_features", outputCol="features", minDocFreq=0),
    ])


def normalized_words(words: list) -> list:
    """Stop words normalized like the titles (computed locally: the list is small)."""
    import re
    import unicodedata

    from khabar.functions.text import ARABIC_FROM, ARABIC_TO

    table = str.maketrans(ARABIC_FROM, ARABIC_TO)
    out = []
    for w in words:
        x = re.sub("[\u064B-\u0652\u0670\u0640]", "", w).translate(table)
        x = "".join(" " if unicodedata.category(c).startswith("P") else c for c in x)
        out.append(" ".join(x.split()))
    return sorted(set(out))


def used_buckets(idf_model: IDFModel) -> list:
    """Buckets that occur in at least one fitted row (at most ``numFeatures`` entries)."""
    used = [i for i, df in enumerate(idf_model.docFreq) if df > 0]
    return used or [0]


def counted(rows: DataFrame, stop_words: list, config: ClassifierConfig = ClassifierConfig()) -> DataFrame:
    """``raw_features`` of each title, the hashed counts of its words.  Nothing is fitted for them, so fits can share them."""
    return PipelineModel(stages=featurizer(stop_words, config).getStages()[:-1]).transform(rows)


def narrowed(counts: DataFrame, idf_model: IDFModel, used: list) -> DataFrame:
    """``model_features``: the IDF weights of the ``used`` buckets alone.

    Each row costs as much as it has words, however many buckets are in use.
    """
    entries = F.arrays_zip(sparse_entries("raw_features").getField("indices").alias("bucket"),
                           sparse_entries("raw_features").getField("values").alias("n"))
    buckets = F.flatten(F.transform(entries, lambda x: F.array_repeat(x["bucket"].cast("string"), x["n"].cast("int"))))
    index = CountVectorizerModel.from_vocabulary([str(i) for i in used], inputCol="buckets", outputCol="used_counts")
    weights = ElementwiseProduct(scalingVec=Vectors.dense(idf_model.idf.toArray()[used]), inputCol="used_counts", outputCol="model_features")
    return weights.transform(index.transform(counts.withColumn("buckets", buckets)))


def widened(model: LogisticRegressionModel, used: list, width: int) -> LogisticRegressionModel:
    """The same model for ``features`` of the full ``width``: a bucket that is not ``used`` has the coefficient zero."""
    narrow = model.coefficientMatrix.toArray()
    full = np.zeros((len(narrow), width))
    full[:, used] = narrow
    context = SparkContext.getOrCreate()
    wide = LogisticRegressionModel(context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        model.uid, _py2java(context, DenseMatrix(*full.shape, full.ravel(), isTransposed=True)), _py2java(context, model.interceptVector),
        model.numClasses, len(narrow) > 1))
    return model._copyValues(wide).setFeaturesCol("features")


def trainable(df: DataFrame) -> DataFrame:
    """Rows the model can learn from: a non-empty title and a topic."""
    return df.where(F.col("title").isNotNull() & (F.length("title") > 0) & F.col("topic").isNotNull())


def train(train_rows: DataFrame, stop_words: list, config: ClassifierConfig = ClassifierConfig()) -> PipelineModel:
    """Fit the whole model as one ``PipelineModel``.

    The counts of the training rows stay cached for the passes of the IDF, the
    label index and the optimizer, and are released afterwards.
    """
    return train_counting(train_rows, stop_words, config)[0]


def train_counting(train_rows: DataFrame, stop_words: list,
                   config: ClassifierConfig = ClassifierConfig()) -> tuple[PipelineModel, int]:
    """:func:`train`, also giving the number of iterations it took."""
    cached = counted(train_rows.select("title", "topic"), stop_words, config).select("topic", "raw_features").persist()
    try:
        return fit_counted(cached, stop_words, config)
    finally:
        cached.unpersist()


def fit_counted(counts: DataFrame, stop_words: list, config: ClassifierConfig = ClassifierConfig()) -> tuple[PipelineModel, int]:
    """Fit the model on rows of ``topic`` and the ``raw_features`` that :func:`counted` gives; also the iterations it took.

    Buckets that never occur in training have zero variance, so with
    standardization their coefficients are exactly zero.  Leaving them out
    gives the same predictions while the optimizer moves vectors of the used
    width instead of the full hash width on every iteration.
    """
    *text, idf = featurizer(stop_words, config).getStages()
    idf_model = idf.fit(counts)
    used = used_buckets(idf_model)
    labels = StringIndexer(inputCol="topic", outputCol="label", stringOrderType="frequencyDesc").fit(counts)
    fitted = LogisticRegression(
        featuresCol="model_features", labelCol="label", maxIter=config.max_iter, regParam=config.reg_param,
        elasticNetParam=config.elastic_net, tol=config.tol, family=config.family, fitIntercept=True, standardization=True,
        maxBlockSizeInMB=BLOCK_MB,
    ).fit(labels.transform(narrowed(counts, idf_model, used)).select("label", "model_features"))
    return (PipelineModel(stages=[*text, idf_model, labels, widened(fitted, used, config.num_features)]),
            int(fitted.summary.totalIterations))


def stage_of(model: PipelineModel, kind):
    """The first stage of ``model`` of the given class."""
    return next(s for s in model.stages if isinstance(s, kind))


def labels_of(model: PipelineModel) -> list:
    """Topic names in label-index order."""
    return list(stage_of(model, StringIndexerModel).labels)


def score(model: PipelineModel, df: DataFrame, keep_topic_as: str | None = "true_topic") -> DataFrame:
    """Add ``topic_id``, ``predicted`` (topic name) and ``probability`` of that topic.

    An incoming ``topic`` column is set aside (renamed to ``keep_topic_as``, or
    dropped) so that it cannot influence scoring or fail on unseen values.
    """
    if "topic" in df.columns:
        df = df.withColumnRenamed("topic", keep_topic_as) if keep_topic_as else df.drop("topic")
    scored = model.transform(df)
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels_of(model))
    return (names.transform(scored)
            .withColumn("topic_id", F.col("prediction").cast("int"))
            .withColumn("probability", F.array_max(vector_to_array(F.col("probability"))))
            .drop("norm_title", "tokens", "filtered", "raw_features", "features", "model_features",
                  "rawPrediction", "prediction"))


def score_counted(model: PipelineModel, counts: DataFrame) -> DataFrame:
    """``topic`` and ``predicted`` of rows whose words :func:`counted` has counted."""
    rest = [stage for stage in model.stages if isinstance(stage, (IDFModel, LogisticRegressionModel))]
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels_of(model))
    return names.transform(PipelineModel(stages=rest).transform(counts)).select("topic", "predicted")


def accuracy(scored: DataFrame, truth: str = "topic", predicted: str = "predicted") -> DataFrame:
    """``n``, ``correct`` and ``accuracy`` = correct / n (null when n is 0)."""
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col(truth) == F.col(predicted)).alias("correct"))
    return agg.withColumn("accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")))


def confusion(scored: DataFrame, truth: str = "topic", predicted: str = "predicted") -> DataFrame:
    """Rows counted per (true topic, predicted topic)."""
    return scored.groupBy(F.col(truth).alias("topic"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def precision_recall(confusion_counts: DataFrame) -> DataFrame:
    """Per true topic: support, recall, and precision (null when never predicted)."""
    diag = F.when(F.col("topic") == F.col("predicted"), F.col("n")).otherwise(0)
    by_truth = confusion_counts.groupBy("topic").agg(F.sum("n").alias("support"), F.sum(diag).alias("correct"))
    by_pred = confusion_counts.groupBy(F.col("predicted").alias("topic")).agg(F.sum("n").alias("predicted_n"))
    return (by_truth.join(by_pred, "topic", "left")
            .select("topic", F.col("support").cast("long"),
                    F.when(F.col("predicted_n") > 0, F.col("correct") / F.col("predicted_n")).alias("precision"),
                    (F.col("correct") / F.col("support")).alias("recall")))


def save(model: PipelineModel, path: str) -> None:
    """Save the fitted model, replacing whatever was at ``path``."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    """Load a model saved by :func:`save`."""
    return PipelineModel.load(path)


def attach_predictions(headlines: DataFrame, predictions: DataFrame, on: str = "title") -> DataFrame:
    """Inner join of headlines to one prediction per ``on`` value.

    The prediction side is made unique per key first, so a title seen n times
    yields n rows, never n squared.  A breaking headline can carry a large
    share of all records; adaptive execution then splits its partition.
    """
    unique = predictions.dropDuplicates([on])
    return headlines.join(unique, on, "inner")


def curate(scored: DataFrame) -> DataFrame:
    """The curated output of scored headlines: id, title, link, class index, topic name."""
    return scored.select("uuid", "title", "link", "topic_id", F.col("predicted").alias("topic"))
