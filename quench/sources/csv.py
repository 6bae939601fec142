"""CSV tables: GBK or UTF-8, with a header row, written and read back with explicit schemas.

Spark writes a folder of part files, one per partition, so a large export stays parallel
in both directions. Text may hold commas, quotes and line breaks: quotes are doubled
(RFC 4180) and files are read with ``multiLine`` so a quoted line break stays inside its
cell. Leading and trailing spaces are kept. NULL is written as ``\\N``, so that empty text stays
text; a cell whose own text is backslashes and an N gets one more backslash, which reading takes
away. GBK needs ``spark.sql.legacy.javaCharsets``, which must still be set when the action runs;
characters GBK cannot encode are written as '?'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quench.operators.indexing import dense_index
from quench.session import store

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"


def enable_charset(spark: SparkSession, encoding: str) -> None:
    """Let Spark's CSV source use legacy Java charsets such as GBK."""
    if encoding.upper().replace("-", "") not in ("UTF8", "UTF16", "USASCII", "ISO88591"):
        spark.conf.set(LEGACY_CHARSETS, "true")


def _options(encoding: str) -> dict[str, str]:
    return {
        "header": "true",
        "encoding": encoding,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "nanValue": "NaN",
        "nullValue": "\\N",
    }


def _replace_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """``df`` with a match of ``pattern`` replaced in every text column."""
    # By position, as two columns may have one name.
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    cells = [F.regexp_replace(f.name, pattern, replacement) if isinstance(f.dataType, StringType) else F.col(f.name) for f in numbered.schema]
    return numbered.select(*cells).toDF(*df.columns)


def write_csv(
    df: DataFrame,
    path: str,
    encoding: str = "UTF-8",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as CSV with a header row (one folder of part files, or one per partition value)."""
    enable_charset(df.sparkSession, encoding)
    written = _replace_text(df, r"\A(\\+N)\z", r"\\$1")
    writer = written.write.mode(mode).options(**_options(encoding)).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema (no inference pass)."""
    enable_charset(spark, encoding)
    read = spark.read.schema(schema).options(**_options(encoding)).option("multiLine", "true").csv(path)
    return _replace_text(read, r"\A\\(\\+N)\z", "$1")


def read_csv_header(spark: SparkSession, path: str, encoding: str = "UTF-8") -> list[str]:
    """The raw header cells of a CSV folder or file, blanks as ''."""
    enable_charset(spark, encoding)
    opts = _options(encoding)
    opts["header"] = "false"
    row = spark.read.options(**opts).option("multiLine", "true").csv(path).first()
    return ["" if v is None else v for v in row] if row is not None else []


def normalize_header_names(names: list[str]) -> list[str]:
    """Header names made unique the way pandas reads them.

    A name without any character becomes 'Unnamed: i' (i its position from 0); a name seen before gets '.1',
    '.2', … in order of appearance, skipping suffixes that would clash with another name.
    """
    out: list[str] = []
    seen: dict[str, int] = {}
    named = ["Unnamed: %d" % i if not n else n for i, n in enumerate(names)]
    taken = set()
    for n in named:
        if n in seen:
            k = seen[n]
            candidate = f"{n}.{k}"
            while candidate in taken or candidate in named:
                k += 1
                candidate = f"{n}.{k}"
            seen[n] = k + 1
            out.append(candidate)
            taken.add(candidate)
        else:
            seen[n] = 1
            out.append(n)
            taken.add(n)
    return out


def read_csv_normalized(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """All cells as text, columns named by :func:`normalize_header_names` of the raw header."""
    names = normalize_header_names(read_csv_header(spark, path, encoding))
    schema = ", ".join(f"`c{i}` string" for i in range(len(names)))
    df = read_csv(spark, path, schema, encoding)
    return df.toDF(*names)


def describe_columns(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Per column of a file: ``position`` from 0, ``header`` as written, ``name`` as read, and ``n_filled``, its cells with text."""
    headers = read_csv_header(spark, path, encoding)
    names = normalize_header_names(headers)
    schema = ", ".join(f"`c{i}` string" for i in range(len(names)))
    filled = [F.count_if(F.col(f"c{i}") != "") for i in range(len(names))]
    rows = [F.struct(F.lit(i).alias("position"), F.lit(h).alias("header"), F.lit(n).alias("name"), c.alias("n_filled")) for i, (h, n, c) in enumerate(zip(headers, names, filled))]
    return read_csv(spark, path, schema, encoding).agg(F.array(*rows).alias("columns")).select(F.inline("columns"))


def write_csv_with_index(df: DataFrame, path: str, order_by: str, encoding: str = "UTF-8") -> None:
    """Write ``df`` with the number of each row, in the order of a unique column, in a first column without a header."""
    numbered = dense_index(df, order_by=order_by, index_col="_index")
    write_csv(numbered.select("_index", *[F.col(f"`{c}`") for c in df.columns]).toDF("", *df.columns), path, encoding)


def read_csv_in_order(spark: SparkSession, path: str, schema: StructType | str, encoding: str = "UTF-8") -> DataFrame:
    """Add ``position``, the number of each data line from 0, through the files in the order of their names.

    Cells hold no line breaks, so that Spark may cut the files anywhere. A cut's lines are numbered
    as they are read, and start where the counts of the cuts before it end; nothing is sorted.
    """
    enable_charset(spark, encoding)
    lines = spark.read.schema(schema).options(**_options(encoding)).option("recursiveFileLookup", "true").csv(path)
    place = {"_file": F.col("_metadata.file_path"), "_cut": F.col("_metadata.file_block_start"), "_line": F.monotonically_increasing_id()}
    # Stored once, so that both steps below see the same numbers.
    read = store(lines.select("*", *[c.alias(n) for n, c in place.items()]), "lines")
    cuts = read.groupBy("_file", "_cut").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.orderBy("_file", "_cut").rowsBetween(Window.unboundedPreceding, -1)
    starts = cuts.select("_file", "_cut", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = read.join(starts, ["_file", "_cut"])
    return numbered.withColumn("position", F.col("_line") + F.col("_shift")).drop(*place, "_shift")


def drop_columns_matching(df: DataFrame, prefix: str = "Unnamed") -> DataFrame:
    """Drop the columns whose name starts with ``prefix`` (blank-headed index columns)."""
    keep = [c for c in df.columns if not c.startswith(prefix)]
    return df.select(*[F.col(f"`{c}`") for c in keep])
