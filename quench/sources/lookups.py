"""Keyed lookups stored as one JSON object per file: ``{"column_names": [...], "<key>": [...], ...}``.

Each file becomes rows ``(lookup_key, entry_no, values)``, the shape every lookup operator
takes. ``entry_no`` orders entries by file, then by position in it: files follow each other by
path, numbers in a path counting by value (``part-10`` comes after ``part-9``). Repeated keys are
all kept (the later entry, with the higher ``entry_no``, is the valid one). Numbers keep their JSON
text; a bare ``NaN`` or ``Infinity`` becomes that word. A JSON object is a single record, so
each file is parsed by one task; many files are parsed in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BARE_WORDS = ['"NaN"', '"Infinity"', '"-Infinity"']
#: ``entry_no`` holds the position in the file in so many bits, and the file's place above them.
POSITION_BITS = 32


def file_place(entry_no: Column) -> Column:
    """The place, from 0, of an entry's file among the files of its lookup."""
    return F.shiftright(entry_no, POSITION_BITS).cast("int")


def _in_order(path: str) -> tuple:
    return [int(part) if i % 2 else part for i, part in enumerate(re.split(r"([0-9]+)", path))], path


def read_json_lookup(spark: SparkSession, path: str) -> DataFrame:
    # Only the names of the files are read here, not their content.
    names = spark.read.format("binaryFile").load(path).select("_metadata.file_path").distinct().collect()
    places = list(enumerate(sorted((r["file_path"] for r in names), key=_in_order)))
    files = F.broadcast(spark.createDataFrame(places, "_place long, _file string"))
    raw = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("_file")).join(files, "_file")
    parsed = raw.select(
        "_place",
        F.posexplode(F.from_json("value", "map<string,array<string>>", {"allowNonNumericNumbers": "true"})).alias(
            "_position", "lookup_key", "values"
        ),
    )
    values = F.transform(
        F.col("values"), lambda v: F.when(v.isin(*_BARE_WORDS), F.regexp_replace(v, '"', "")).otherwise(v)
    )
    entry_no = F.shiftleft("_place", POSITION_BITS) + F.col("_position")
    return parsed.select("lookup_key", entry_no.alias("entry_no"), values.alias("values"))
