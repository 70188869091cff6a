"""A Parquet table kept in parts that are replaced whole.

Every load writes its rows to a folder of its own and then adds one small file
to the table's log, which says where each part it replaced now lies. Readers
follow the log, so they see a load either whole or not at all, whenever it
stops, and the files of other parts stay as they are. Nothing is deleted:
``unused_folders`` lists what no part needs any more.

One load at a time may run on a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# One row for each part that a load replaced, and one without part that holds the
# columns of the load.
_LOG = "version long, part string, folder string, columns string"
_PART = "_part"


def _log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG).parquet(f"{root}/log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def current_parts(spark: SparkSession, root: str) -> dict[str, str | None]:
    """Every part loaded so far, by name, with its folder below ``root``; None if
    its last load left it without rows."""
    newest = (_log(spark, root).where(F.col("part").isNotNull())
              .groupBy("part").agg(F.max_by(F.struct("folder"), "version").alias("place")))
    return {r.part: r.place.folder for r in newest.orderBy("part").collect()}


def replace_parts(rows: DataFrame, part: Column, root: str, parts: Sequence[str] | None = None) -> list[str]:
    """Replaces parts of the table ``root`` by ``rows``; returns their names.

    ``part`` names the part of each row: never null, and fit for a folder name.
    With ``parts`` exactly these are replaced: other rows are left out, and a
    part without rows becomes empty. Otherwise the parts found in ``rows`` are.
    Spark splits a part that holds most rows over several files, and gives small
    ones one file each.
    """
    spark = rows.sparkSession
    named = rows.withColumn(_PART, part)
    if parts is not None:
        named = named.where(F.col(_PART).isin(list(parts)))
    folder = f"data/{uuid.uuid4().hex}"
    named.hint("rebalance", _PART).write.partitionBy(_PART).parquet(f"{root}/{folder}")
    written = {r[0] for r in spark.read.schema(f"{_PART} string").parquet(f"{root}/{folder}").distinct().collect()}
    replaced = sorted(written if parts is None else parts)
    _commit(spark, root, rows.schema, {
        name: f"{folder}/{_PART}={name}" if name in written else None for name in replaced})
    return replaced


def _commit(spark: SparkSession, root: str, columns: StructType, folders: dict[str, str | None]) -> None:
    """Adds one file to the log. Until it is there, readers see the parts as before."""
    version = (_log(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    entries = [(version, None, None, columns.json())] + [(version, *place, None) for place in folders.items()]
    spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def read_parts(spark: SparkSession, root: str, parts: Sequence[str] | None = None) -> DataFrame:
    """The rows of the table, or of the named ``parts`` alone, whose files are
    then the only ones read. Parts that were never loaded hold no rows."""
    columns = _log(spark, root).agg(F.max_by("columns", F.when(F.col("part").isNull(), F.col("version")))).first()[0]
    if columns is None:
        raise ValueError(f"nothing was loaded to {root} yet")
    columns = StructType.fromJson(json.loads(columns))
    folders = [f"{root}/{folder}" for name, folder in current_parts(spark, root).items()
               if folder and (parts is None or name in parts)]
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders that earlier loads wrote and no part needs any more. They may be
    removed once no reader that started before the last load is running."""
    needed = set(current_parts(spark, root).values())
    old = _log(spark, root).where(F.col("folder").isNotNull()).select("folder").distinct().collect()
    return sorted(f"{root}/{r.folder}" for r in old if r.folder not in needed)
