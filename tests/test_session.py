"""Work folders come from the session's shared checkpoint folder, one per run."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import khabar
from khabar.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_named_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)


def test_timezone_is_utc(spark):
    from khabar.session import ensure_timezone

    ensure_timezone(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_executors_get_the_package(tmp_path):
    """A session started elsewhere, with the package known to the driver alone."""
    root = Path(khabar.__file__).parent.parent
    script = f"""
import sys
sys.path.insert(0, {str(root)!r})
from khabar.session import build_session
spark = build_session(master="local[1]", conf={{"spark.sql.warehouse.dir": {str(tmp_path)!r}}})

def origin(batches):
    import khabar.streaming.deliveries as module
    for batch in batches:
        yield batch.assign(file=module.__file__)[["file"]]

print("FOUND", spark.range(1).mapInPandas(origin, "file string").first().file)
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "khabar.zip" in done.stdout.split("FOUND")[1], done.stderr[-2000:]
