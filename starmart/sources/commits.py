"""Tables that change together: data folders that become visible by one commit.

New rows are written to folders of their own, which nobody reads yet. A commit is one small
file that lists every table's folders, so readers see all changes of a load or none. A load
that broke off leaves folders that no commit names; running it again starts from the last commit.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import MissingInputError


@dataclass(frozen=True)
class Commit:
    """``folders`` of each table, and names of the batches ``loaded`` so far."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    loaded: list[str] = field(default_factory=list)


def latest(spark: SparkSession, base: str) -> Commit:
    """The newest complete commit below ``base``; an empty one if there is none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marker = hadoop.Path(f"{base}/_commits/*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker) or ()
    if not found:
        return Commit()
    newest = max((f.getPath().getParent() for f in found), key=lambda path: int(path.getName()))
    return Commit(**json.loads(spark.read.text(newest.toString(), wholetext=True).first()[0]))


def stage(df: DataFrame, base: str, name: str) -> str:
    """Write rows of a table to a new folder, which a later commit may name."""
    folder = f"{base}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def commit(spark: SparkSession, base: str, before: Commit, added: dict[str, str], loaded: Iterable[str]) -> Commit:
    """Add staged folders to their tables, all at once. Fails if another load committed meanwhile."""
    folders = {name: [*before.folders.get(name, []), *([added[name]] if name in added else [])] for name in {**before.folders, **added}}
    after = Commit(before.number + 1, folders, [*before.loaded, *loaded])
    row = spark.createDataFrame([(json.dumps(after.__dict__),)], "value string").coalesce(1)
    row.write.mode("errorifexists").text(f"{base}/_commits/{after.number}")
    return after


def read(spark: SparkSession, state: Commit, name: str) -> DataFrame:
    """A table as of a commit."""
    if name not in state.folders:
        raise MissingInputError(f"no commit holds table {name!r}")
    return spark.read.parquet(*state.folders[name])
