"""Stored tables whose parts are replaced in place, all at once for their readers.

A part is a hash bucket of keys, a date or any other share of the rows, and has
two places on storage.  A change writes the parts it touches to their free places,
then commits which place now holds which part.  So a reader sees the table
before or after a change and nothing between, a change that fails leaves the table
as it was, untouched parts keep their files, and storage never holds more than two
copies of a part.  The commit also names the deliveries taken in so far, so that
none is taken in twice.

One job at a time may change a table.  A reader that is still at work when a part
changes for the second time after it began may find the part's files gone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT = "version long, places map<string,int>, taken array<string>"


@dataclass
class Commit:
    """Which place holds each part after change number ``version``, and the deliveries taken in."""

    version: int = 0
    places: dict[str, int] = field(default_factory=dict)
    taken: list[str] = field(default_factory=list)


def bucket(buckets: int, *key: str) -> Column:
    """The part of a row whose keys are dealt to ``buckets`` parts; its name tells their number."""
    return F.format_string(f"%d of {buckets}", F.pmod(F.xxhash64(*key), F.lit(buckets)))


class PartTable:
    """The table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self) -> Commit:
        """The last change; version 0 before the first one."""
        try:
            found = self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits").orderBy(F.desc("version")).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            found = None
        return Commit(found["version"], found["places"], found["taken"]) if found else Commit()

    def read(self, parts: list[str] | None = None) -> DataFrame | None:
        """The rows of all parts, or of some, without the files of others; None if there are none."""
        places = self.commit().places
        wanted = {p: places[p] for p in (places if parts is None else parts) if p in places}
        return self.at(wanted).drop("place", "part", "change") if wanted else None

    def at(self, places: dict[str, int], schema: T.StructType | None = None) -> DataFrame:
        """What lies in the given places of parts; the condition prunes all other files."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        stored = reader.parquet(f"{self.path}/rows")
        return stored.where(F.concat_ws("/", "place", "part").isin([f"{place}/{part}" for part, place in places.items()]))

    def replace(self, rows: DataFrame, part: Column, parts: list[str], taken: str | None = None,
                files_per_part: int = 1, sort_by: list[str] | None = None) -> None:
        """Store ``rows`` as the new contents of ``parts``; one without rows becomes empty.

        ``part`` tells the part of a row.  A large part is written by
        ``files_per_part`` tasks, and ``sort_by`` orders the rows of each file.
        ``taken`` names the delivery that the change takes in.
        """
        last = self.commit()
        version, places = last.version + 1, {p: 1 - last.places.get(p, 1) for p in parts}
        if parts:
            second = [p for p in parts if places[p]]
            placed = rows.withColumns({"change": F.lit(version), "part": part}).withColumn("place", F.col("part").isin(second).cast("int"))
            share = F.pmod(F.xxhash64(*rows.columns), F.lit(files_per_part))
            (placed.repartition("part", share).sortWithinPartitions("part", *(sort_by or []))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place", "part").parquet(f"{self.path}/rows"))
            # A part that got no rows may still show those of an earlier change in its free place.
            written = self.at(places, placed.schema).where(F.col("change") == version).select(F.col("part").cast("string")).distinct().collect()
            places = {r["part"]: places[r["part"]] for r in written}
        done = (version, {p: n for p, n in last.places.items() if p not in parts} | places, last.taken + ([taken] if taken else []))
        # The commit before this one stays readable until the new one is complete.
        (self.spark.createDataFrame([done], COMMIT).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.path}/commits/turn={done[0] % 2}"))
