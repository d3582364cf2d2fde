"""Choosing between topic models: a retrained one against the one in service, and settings against each other."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khabar.operators import classifier as K
from khabar.operators import corpus as C
from khabar.operators.features import stop_words_from
from khabar.plans.model_jobs import model_folder, model_in_service, put_in_service, save_model
from khabar.session import ensure_timezone
from khabar.sources.tables import read_table

#: Fits that run at once; each leaves cores idle between its passes over the rows.
AT_ONCE = 4


def labelled_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list]:
    """Training rows and test rows, both with their bucket, and the stop words."""
    ensure_timezone(spark)
    split = C.split_corpus(K.trainable(read_table(spark, data_dir, "topic_corpus"))).select("title", "topic", "bucket", "side")
    return split.where("side = 'train'"), split.where("side = 'test'"), stop_words_from(read_table(spark, data_dir, "stop_words"))


def held_out_score(model: PipelineModel, test: DataFrame) -> tuple[int, int]:
    """Test rows, and how many of them get their own topic; one the model never saw counts as wrong."""
    row = K.accuracy(K.score(model, test.select("title", "topic"), keep_topic_as="topic")).first()
    return row.n, row.correct


def promote_better_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Retrain on the corpus as it is now, and put the new model into service if it is better.

    Both models are loaded from where they are saved and score the same
    held-out rows.  The one in service stays unless the new one gets more of
    them right.  ``folder`` is where models are saved and put into service, by
    default that of these tables.
    """
    folder = folder or model_folder(spark, data_dir)
    current, current_path = model_in_service(spark, folder)
    train, test, stop_words = labelled_split(spark, data_dir)
    candidate_path = save_model(spark, K.train(train, stop_words), folder)
    candidate = K.load(candidate_path)
    scores = {"current": held_out_score(current, test), "candidate": held_out_score(candidate, test)}
    better = scores["candidate"][1] > scores["current"][1]
    put_in_service(spark, folder, candidate_path if better else current_path)
    trained = lambda model: int(K.stage_of(model, IDFModel).numDocs)
    rows = [(name, trained(model), *scores[name], scores[name][1] / scores[name][0] if scores[name][0] else None, better == (name == "candidate"))
            for name, model in (("current", current), ("candidate", candidate))]
    return spark.createDataFrame(rows, "model string, n_train long, n_test long, correct long, accuracy double, in_service boolean")


def tune_topic_classifier(spark: SparkSession, data_dir: str, folds: int = 3, penalties: tuple = (0.0, 0.01),
                          folder: str | None = None) -> DataFrame:
    """Cross-validate Arabic normalization and the squared penalty, and save the model with the best setting.

    A title's fold comes from its hash, so all its copies share one.  Every
    stage, stop words and document frequencies included, is fitted on the other
    folds alone.  The test side of the corpus is never used.  The chosen model
    is fitted on all training rows, scores raw titles, and is put into service
    in ``folder``, by default ``tuned`` beside the models of these tables.
    """
    train, _, stop_words = labelled_split(spark, data_dir)
    folder = folder or f"{model_folder(spark, data_dir)}/tuned"
    rows = train.withColumn("fold", F.col("bucket") % folds)
    settings = [K.ClassifierConfig(normalize=normalize, reg_param=penalty) for normalize in (False, True) for penalty in penalties]
    # Words are counted once for all fits with the same spelling.
    counts = {normalize: K.counted(rows, stop_words, K.ClassifierConfig(normalize=normalize)).select("topic", "fold", "raw_features").persist()
              for normalize in (False, True)}

    def score_fold(task: tuple[K.ClassifierConfig, int]) -> tuple[int, int]:
        config, fold = task
        mine = counts[config.normalize]
        model, _ = K.fit_counted(mine.where(F.col("fold") != fold), stop_words, config)
        row = K.accuracy(K.score_counted(model, mine.where(F.col("fold") == fold))).first()
        return row.n, row.correct

    try:
        used = [r.fold for r in counts[False].select("fold").distinct().collect()]
        with ThreadPool(AT_ONCE) as pool:
            found = pool.map(inheritable_thread_target(spark)(score_fold), [(config, fold) for config in settings for fold in used])
        totals = [tuple(map(sum, zip(*found[i * len(used):(i + 1) * len(used)], strict=True))) for i in range(len(settings))]
        best = min(range(len(settings)), key=lambda i: (-totals[i][1], settings[i].reg_param, settings[i].normalize))
        put_in_service(spark, folder, save_model(spark, K.fit_counted(counts[settings[best].normalize], stop_words, settings[best])[0], folder))
    finally:
        for frame in counts.values():
            frame.unpersist()
    return spark.createDataFrame(
        [(config.normalize, config.reg_param, n, correct, correct / n, i == best)
         for i, (config, (n, correct)) in enumerate(zip(settings, totals, strict=True))],
        "normalized boolean, penalty double, n long, correct long, accuracy double, chosen boolean")
