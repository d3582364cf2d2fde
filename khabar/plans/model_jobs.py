"""Feature, training, scoring and clustering jobs over the labelled corpus."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from khabar.operators import classifier as K
from khabar.operators import corpus as C
from khabar.operators import features as Fe
from khabar.operators.ordering import top_k
from khabar.plans.message_jobs import titled_headlines
from khabar.session import checkpoint_root, ensure_timezone, work_dir
from khabar.sinks.notes import read_note, write_note
from khabar.sources.tables import read_table


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_timezone(spark)
    return read_table(spark, data_dir, "topic_corpus")


def _stop_words(spark: SparkSession, data_dir: str) -> list:
    return Fe.stop_words_from(read_table(spark, data_dir, "stop_words"))


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled corpus rows with ``tokens`` and stop-word ``filtered`` tokens."""
    tokens = Fe.tokenize(_corpus(spark, data_dir))
    return Fe.remove_stop_words(tokens, _stop_words(spark, data_dir))


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased titles split on each single white-space character."""
    return Fe.tokenize(_corpus(spark, data_dir)).select("row_id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists without stop words (case ignored; order, repeats, empties kept)."""
    return _filtered(spark, data_dir).select("row_id", "filtered")


def hash_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw counts of each row's filtered terms per hash bucket (262,144 buckets)."""
    return Fe.hash_term_counts(_filtered(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts weighted by IDF fitted on the training rows only."""
    split = C.split_corpus(_filtered(spark, data_dir))
    counts = Fe.hash_term_counts(split, keep=("side",))
    n_train = split.where(F.col("side") == "train").select(F.count(F.lit(1))).scalar()
    idf = Fe.idf_weights(counts.where(F.col("side") == "train"), n_train)
    return Fe.tfidf(counts, idf, n_train).select("row_id", "bucket", "idf", "weight")


def idf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency, IDF and smallest term of every bucket over the whole corpus."""
    filtered = _filtered(spark, data_dir)
    n_docs = filtered.select(F.count(F.lit(1))).scalar()
    idf = Fe.idf_weights(Fe.hash_term_counts(filtered), n_docs)
    terms = filtered.select(F.explode("filtered").alias("term")).distinct()
    samples = Fe.term_buckets(terms).groupBy("bucket").agg(F.min("term").alias("sample_term"))
    return idf.join(samples, "bucket", "left").select("bucket", "df", "idf", "sample_term")


def index_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics numbered by falling training frequency, ties by name."""
    train, _ = C.train_test(_corpus(spark, data_dir))
    counts = train.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    # The label set is a handful of topics; ranking it needs no partitioning.
    label = F.row_number().over(Window.orderBy(F.desc("n"), F.col("topic"))) - 1
    return counts.withColumn("label", label.cast("int"))


def stop_word_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: tokens before filtering, tokens removed, and the removed share."""
    f = _filtered(spark, data_dir)
    agg = f.groupBy("topic").agg(F.sum(F.size("tokens")).alias("tokens"),
                                 F.sum(F.size("tokens") - F.size("filtered")).alias("removed"))
    return agg.withColumn("removed_share", F.when(F.col("tokens") > 0, F.col("removed") / F.col("tokens")))


def top_words_per_topic(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent non-stop words of each topic."""
    terms = (_filtered(spark, data_dir).select("topic", F.explode("filtered").alias("term"))
             .where(F.length("term") > 0))
    counts = terms.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, k, [F.desc("n"), F.col("term")], "rank", group=["topic"])
    return ranked.select("topic", "term", "n", F.col("rank").cast("int"))


# ---------------------------------------------------------------- the classifier

def _split(spark: SparkSession, data_dir: str):
    split = C.split_corpus(K.trainable(_corpus(spark, data_dir)))
    return split.where(F.col("side") == "train"), split.where(F.col("side") == "test")


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the models of a folder of tables are saved; it stays in use while the tables grow."""
    return f"{checkpoint_root(spark)}/khabar/models/topic-{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save a model under a path of its own in ``folder``, which is returned."""
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    K.save(model, path)
    return path


def put_in_service(spark: SparkSession, folder: str, path: str) -> None:
    """Make the model saved at ``path`` the one that jobs load from ``folder``.

    The change is one step: at any moment they find the old model or the new one, whole.
    """
    write_note(spark, f"{folder}/in_service.json", {"model": path})


def fit_and_save(spark: SparkSession, data_dir: str):
    """Fit on the training side, save and put into service; returns (model, path, iterations)."""
    train, _ = _split(spark, data_dir)
    model, iterations = K.train_counting(train, _stop_words(spark, data_dir))
    folder = model_folder(spark, data_dir)
    path = save_model(spark, model, folder)
    put_in_service(spark, folder, path)
    return model, path, iterations


def train_first_model(spark: SparkSession, data_dir: str) -> None:
    """Run the training job if no model of these tables is in service yet."""
    if not read_note(spark, f"{model_folder(spark, data_dir)}/in_service.json"):
        fit_and_save(spark, data_dir)


def saved_model(spark: SparkSession, data_dir: str, path: str | None = None):
    """Load the model at ``path``, by default the one in service for these tables; returns (model, path).  Never trains."""
    return (K.load(path), path) if path else model_in_service(spark, model_folder(spark, data_dir))


def model_in_service(spark: SparkSession, folder: str):
    """The model that was last put into service in ``folder``; returns (model, path)."""
    note = read_note(spark, f"{folder}/in_service.json")
    if not note:
        raise FileNotFoundError(f"no topic model in service in {folder}; run the job train_topic_classifier first")
    return K.load(note["model"]), note["model"]


def fit_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the six-stage model, save it, and describe what was saved."""
    from pyspark.ml.feature import HashingTF

    model, path, iterations = fit_and_save(spark, data_dir)
    width = int(K.stage_of(model, HashingTF).getNumFeatures())
    return spark.createDataFrame(
        [(path, K.labels_of(model), width, iterations)],
        "model_path string, labels array<string>, num_features int, iterations int")


def train_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train side, save the model, and report hold-out accuracy."""
    train, test = _split(spark, data_dir)
    model, _, _ = fit_and_save(spark, data_dir)
    return _train_report(train, K.score(model, test, keep_topic_as="topic"))


def _train_report(train: DataFrame, scored: DataFrame) -> DataFrame:
    n_train = train.select(F.count(F.lit(1))).scalar()
    return (K.accuracy(scored).withColumnRenamed("n", "n_test")
            .select(n_train.alias("n_train"), "n_test", "correct", "accuracy"))


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    train_first_model(spark, data_dir)
    model, _ = saved_model(spark, data_dir)
    _, test = _split(spark, data_dir)
    return K.score(model, test.select("row_id", "title", "topic"), keep_topic_as="topic")


def classify_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored: true topic, predicted topic and its probability."""
    return _holdout(spark, data_dir).select("row_id", "topic", "predicted", "probability")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows counted by true and predicted topic."""
    return K.confusion(_holdout(spark, data_dir))


def per_topic_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and support of each topic on the held-out rows."""
    return K.precision_recall(K.confusion(_holdout(spark, data_dir)))


def model_save_load_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a freshly fitted model against the same model saved and loaded elsewhere.

    The saved model is loaded in a separate session that reads the test rows
    itself and writes its predictions, as a scoring job would.
    """
    train, _ = _split(spark, data_dir)
    test = C.split_corpus(_corpus(spark, data_dir)).where(F.col("side") == "test")
    model = K.train(train, _stop_words(spark, data_dir))
    root = work_dir(spark, "round_trip")
    K.save(model, f"{root}/model")
    before = K.score(model, test.select("row_id", "title", "topic")).select(
        "row_id", F.col("topic_id").alias("before"))

    other = spark.newSession()
    other_test = C.split_corpus(_corpus(other, data_dir)).where(F.col("side") == "test")
    (K.score(K.load(f"{root}/model"), other_test.select("row_id", "title", "topic"))
     .select("row_id", F.col("topic_id").alias("after"))
     .write.mode("overwrite").parquet(f"{root}/after"))

    after = spark.read.parquet(f"{root}/after")
    return before.join(after, "row_id", "full_outer").select("row_id", "before", "after")


def rescore_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct titled headline of the message log scored by the saved model."""
    train_first_model(spark, data_dir)
    model, _ = saved_model(spark, data_dir)
    titles = titled_headlines(spark, data_dir).select("title").distinct()
    return K.score(model, titles).select("title", "topic_id", F.col("predicted").alias("topic"), "probability")


def cluster_headlines(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42,
                      max_passes: int = 300) -> DataFrame:
    """k-means over unit-length TF-IDF vectors of the titled corpus; the model is saved.

    Columns that are zero in every vector do not change any distance, so the
    vectors are sliced to the buckets that occur before clustering.  Stops with
    an error if the clusters have not settled after ``max_passes``.
    """
    from pyspark.ml.feature import VectorSlicer

    corpus = _corpus(spark, data_dir).where(F.col("title").isNotNull()).select("row_id", "title")
    cached = corpus.persist()
    try:
        features = Pipeline(stages=[
            Fe.tokenizer("title", "tokens"),
            Fe.stop_word_remover(_stop_words(spark, data_dir), "tokens", "filtered"),
            Fe.hasher("filtered", "raw_features"),
            IDF(inputCol="raw_features", outputCol="tfidf", minDocFreq=0),
        ]).fit(cached)
        head = Pipeline(stages=[
            VectorSlicer(inputCol="tfidf", outputCol="used", indices=K.used_buckets(features.stages[-1])),
            Normalizer(inputCol="used", outputCol="features", p=2.0),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_passes, tol=0.0),
        ]).fit(features.transform(cached))
        if head.stages[-1].summary.numIter >= max_passes:
            raise RuntimeError(f"the clusters had not settled after {max_passes} passes")
        model = PipelineModel(stages=features.stages + head.stages)
    finally:
        cached.unpersist()
    model.write().overwrite().save(work_dir(spark, "cluster_model"))
    return model.transform(corpus).select("row_id", F.col("cluster").cast("int"))


def curate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled headlines of the message log scored and shaped as curated rows.

    Each distinct title is scored once and joined back to every record that
    carries it, so repeats of a breaking headline cost one prediction.
    """
    from khabar.operators.messages import assign_ids

    train_first_model(spark, data_dir)
    model, _ = saved_model(spark, data_dir)
    headlines = assign_ids(titled_headlines(spark, data_dir))
    predictions = K.score(model, headlines.select("title").distinct(), keep_topic_as=None)
    scored = K.attach_predictions(headlines, predictions.select("title", "topic_id", "predicted"))
    return K.curate(scored.select("uuid", "source", "partition", "offset", "title", "link", "topic_id",
                                  "predicted")).select("uuid", "title", "link", "topic_id", "topic")


def predicted_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of unseen (held-out) headlines the saved model files under each topic."""
    from khabar.operators.reports import topic_distribution

    predicted = _holdout(spark, data_dir).select(F.col("predicted").alias("topic"))
    return topic_distribution(predicted)


def predicted_topic_trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, UTC day and predicted topic: titled records, scored by the saved model.

    Each distinct title is scored once and joined back to its records, so a
    headline republished thousands of times costs one prediction.
    """
    train_first_model(spark, data_dir)
    model, _ = saved_model(spark, data_dir)
    headlines = titled_headlines(spark, data_dir).select("source", "ts", "title")
    predictions = K.score(model, headlines.select("title").distinct(), keep_topic_as=None).select(
        "title", F.col("predicted").alias("topic"))
    return (K.attach_predictions(headlines, predictions)
            .groupBy("source", F.to_date("ts").alias("day"), "topic")
            .agg(F.count(F.lit(1)).alias("n")))


def predicted_topic_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, week (starting Monday, UTC) and topic: share of predicted headlines
    against the topic's share among the training rows, and their difference.

    A large drift means the incoming headlines no longer look like the
    corpus the model learned from.
    """
    from khabar.operators.reports import shares_within

    daily = predicted_topic_trends_daily(spark, data_dir)
    weekly = (daily.groupBy("source", F.date_trunc("week", "day").cast("date").alias("week_start"), "topic")
              .agg(F.sum("n").alias("n")))
    train, _ = _split(spark, data_dir)
    train_counts = train.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    train_share = train_counts.select(
        "topic", (F.col("_n") / train_counts.select(F.sum("_n")).scalar()).alias("train_share"))
    # Topics of the training rows that got no headline in a week have share 0 there.
    topics = train_share.agg(F.collect_set("topic")).scalar()  # the label set
    missing = (weekly.groupBy("source", "week_start").agg(F.collect_set("topic").alias("_seen"))
               .select("source", "week_start", F.explode(F.array_except(topics, "_seen")).alias("topic"), F.lit(0).cast("long").alias("n")))
    return (shares_within(weekly.unionByName(missing), ["source", "week_start"])
            .join(train_share, "topic", "left")
            .withColumn("drift", F.col("share") - F.coalesce(F.col("train_share"), F.lit(0.0)))
            .select("source", "week_start", "topic", "n", "share", "train_share", "drift"))
