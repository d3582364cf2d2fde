"""Streams equal their batch counterparts, across restarts on one checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from khabar.sources.tables import read_table
from tests.conftest import data_dir

SF001 = data_dir("sf0.01")


def arrive(df, folder, name):
    """Write ``df`` as one more file in the watched folder."""
    tmp = os.path.join(folder, f"_staging_{name}")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def message_halves(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("broker"))
    messages = read_table(spark, SF001, "headline_messages")
    return folder, messages.where("offset < 700"), messages.where("offset >= 700"), messages


def _broker_rows(spark, rows):
    return spark.createDataFrame(
        [("wadi", 0, off, ts, 0, None, value) for off, ts, value in rows],
        "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary")


def hourly_tables(spark, folder, pages):
    """A folder of tables in which ``pages`` are all that has been stored so far."""
    for name in ("page_rules", "news_sites"):
        read_table(spark, SF001, name).write.parquet(f"{folder}/{name}.parquet")
    pages.write.parquet(f"{folder}/web_pages.parquet")


def test_scoring_does_not_train(spark, tmp_path):
    import pytest

    from khabar.plans.model_jobs import saved_model

    with pytest.raises(FileNotFoundError, match="train_topic_classifier"):
        saved_model(spark, str(tmp_path))
