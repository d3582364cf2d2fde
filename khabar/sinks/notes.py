"""Small notes that are replaced in one step, to say which of several folders counts.

A table or model is written to a folder of its own first, and the note then
changes to that folder.  Readers thus find the old one or the new one, each whole.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def write_note(spark: SparkSession, path: str, content: dict) -> None:
    """Replace the note at ``path``."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    files = hadoop.FileSystem.newInstance(target.toUri(), conf)
    try:
        files.setWriteChecksum(False)  # local checksums are files of their own and would change later than the note
        target = files.makeQualified(target)
        fresh = hadoop.Path(f"{target.toString()}.{uuid.uuid4().hex}")
        out = files.create(fresh)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        how = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        how[0] = getattr(hadoop, "Options$Rename").OVERWRITE
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(fresh, target, how)
    finally:
        files.close()


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The note at ``path``, or None if there is none."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(conf)
    if not files.exists(target):
        return None
    source = files.open(target)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()
