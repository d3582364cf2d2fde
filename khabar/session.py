"""Session settings and shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC day boundaries,
# adaptive execution for skew and partition coalescing, Arrow for the
# few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Pages can be tens of KB each: bound Arrow batches by bytes, not only rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Streaming state (deduplication keys, counts) on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "khabar", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    send_package(spark)
    return spark


def send_package(spark: SparkSession) -> None:
    """Give executors this package, so that it need not be installed there."""
    context, root = spark.sparkContext, Path(__file__).parent
    if "khabar.zip" in context._python_includes:
        return
    archive = Path(tempfile.mkdtemp(prefix="khabar-")) / "khabar.zip"
    with zipfile.ZipFile(archive, "w") as package:
        for file in sorted(root.rglob("*.py")):
            package.write(file, file.relative_to(root.parent))
    context.addPyFile(str(archive))  # executors fetch it from the driver


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; a directory set on the
    SparkContext is used next.  A local session that has neither gets one under
    its warehouse folder; on a cluster that is an error, as nothing says which
    folder the executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    # Spark puts a folder for this session below the one it was given; saved models must outlive it.
    return context._jsc.sc().getCheckpointDir().get().rstrip("/").rsplit("/", 1)[0]


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/khabar/{label}-{uuid.uuid4().hex[:12]}"


def ensure_timezone(spark: SparkSession) -> None:
    """Day and hour boundaries in this package are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
