"""Stores of files that jobs append to, and whose files can be replaced while others read them."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khabar.sinks.notes import read_note, write_note
from khabar.sources.tables import path_exists

def among(files: Collection[str]) -> Column:
    """Whether ``file`` is one of ``files``; Spark then opens no other ones."""
    return F.expr("file IN (" + ", ".join("'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'" for x in files) + ")") if files else F.lit(False)


@dataclass(frozen=True)
class FileStore:
    """Parquet files in a folder partitioned by ``partition_by``, to which any job or stream appends.

    Replacing files leaves them where they are and writes their successors
    beside the folder.  A note of which files count then changes in one step,
    so readers see all of a change or nothing of it.  Files appended in the
    meantime are not in the note and stay.  Replaced files are left to whoever
    owns the store, who may delete them once no reader uses them.
    """

    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()

    @property
    def successors(self) -> str:
        return f"{self.path}.successors"

    def _note(self, spark: SparkSession) -> dict:
        return read_note(spark, f"{self.successors}/files.json") or {"replaced": [], "runs": []}

    def _current(self, spark: SparkSession, note: dict) -> DataFrame:
        places = [(self.path, [self.path])] if path_exists(spark, self.path) else []
        if note["runs"]:
            places.append((self.successors, note["runs"]))
        found = [spark.read.schema(self.schema).option("basePath", base).parquet(*folders).select(
                    *self.schema.names, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_bytes"))
                 for base, folders in places]
        none = spark.createDataFrame([], T.StructType([*self.schema, T.StructField("file", T.StringType()), T.StructField("file_bytes", T.LongType())]))
        return reduce(DataFrame.unionByName, found or [none]).where(~among(note["replaced"]))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of the store."""
        return self.read_with_files(spark).drop("file", "file_bytes")

    def read_with_files(self, spark: SparkSession) -> DataFrame:
        """All rows, each with the ``file`` that holds it and that file's size, ``file_bytes``."""
        return self._current(spark, self._note(spark))

    def replace(self, spark: SparkSession, change: Callable[[DataFrame], DataFrame], label: str,
                files: Collection[str] | None = None) -> DataFrame:
        """Put what ``change`` makes of the rows of ``files``, by default of all, in their place.

        Returns the new rows as they are stored; columns that the store does
        not have are stored with them but not read by others.  The folder of
        the new files is named by ``label``.  One job at a time may replace
        files: if another one did meanwhile, this one stops and changes nothing.
        """
        note = self._note(spark)
        current = self._current(spark, note)
        # Listed once, so files that come later are not replaced.  Rows name their file with one slash after "file:".
        present = [re.sub("^file:/+", "file:/", x) for x in current.inputFiles()]
        chosen = set(present if files is None else files)
        rows = change((current if files is None else current.where(among(files))).drop("file", "file_bytes"))
        folder = f"{self.successors}/run={label}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*self.partition_by).parquet(folder)
        if self._note(spark) != note:
            raise RuntimeError(f"another job has replaced files of {self.path} meanwhile; run this one again")
        replaced = chosen.union(note["replaced"])
        in_use = {run for x in present if x not in replaced for run in re.findall("/(run=[^/]+)/", x)}
        runs = [x for x in note["runs"] if x.rsplit("/", 1)[1] in in_use]
        write_note(spark, f"{self.successors}/files.json", {"replaced": [x for x in present if x in replaced], "runs": [*runs, folder]})
        return spark.read.schema(rows.schema).parquet(folder)
