"""Keyed lookups: raw rows ``(lookup_key, entry_no, values)`` to entries and attribute tables.

A lookup holds one reserved row, keyed ``column_names``, whose values name the positions of
every other row's values. A key may be stored more than once; only its highest ``entry_no``
counts, and a NULL or empty list there means the key has no entry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.functions.cells import plain_number
from quench.operators.joins import ROW_OVERHEAD_BYTES
from quench.schema import HEADER_KEY


def header_names(raw: DataFrame, header_key: str = HEADER_KEY) -> list[str]:
    """Attribute names by position, from the header row (the highest entry_no if repeated).

    Only that one row reaches the driver: the names decide the output schema.
    """
    row = (
        raw.where(F.col("lookup_key") == header_key)
        .orderBy(F.col("entry_no").desc())
        .select("values")
        .first()
    )
    if row is None or row["values"] is None:
        return []
    return list(row["values"])


@dataclass
class LookupProfile:
    """What a lookup's join plan needs to know before it is built: its attribute names and size."""

    names: list[str]
    rows: int
    size_bound: int


def lookup_profiles(raws: dict[str, DataFrame], header_key: str = HEADER_KEY) -> dict[str, LookupProfile]:
    """Header names and a size bound of each lookup, from one partially aggregated scan of all of them.

    ``size_bound`` bounds the lookup's dimension (one row per key, attributes widened, plus a
    key and a found flag) as a broadcast hash relation holds it: per row a fixed overhead and
    an 8-byte slot per field, and every variable-length byte rounded up to 8, the key counted
    twice (it is stored as its own row too). It is summed over all stored rows, a superset of
    the kept ones, so it never underestimates. Only one row per lookup reaches the driver.
    """
    if not raws:
        return {}
    parts = [
        raw.select(F.lit(name).alias("_lookup"), "lookup_key", "entry_no", "values") for name, raw in raws.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    is_header = F.col("lookup_key") == header_key
    value_bytes = F.aggregate(
        F.coalesce(F.col("values"), F.array().cast("array<string>")),
        F.lit(0).cast("long"),
        lambda acc, v: acc + F.coalesce(F.octet_length(v), F.lit(0)) + 8,
    )
    var_bytes = 2 * (F.octet_length("lookup_key") + 8) + value_bytes
    stats = (
        rows.groupBy("_lookup")
        .agg(
            F.max(F.when(is_header, F.struct("entry_no", "values"))).alias("header"),
            F.sum(F.when(~is_header, var_bytes)).alias("var_bytes"),
            F.count(F.when(~is_header, F.lit(1))).alias("rows"),
        )
        .collect()
    )
    found = {r["_lookup"]: r for r in stats}
    out = {}
    for name in raws:
        r = found.get(name)
        header = r["header"] if r is not None else None
        names = list(header["values"]) if header is not None and header["values"] is not None else []
        n = int(r["rows"]) if r is not None else 0
        var = int(r["var_bytes"] or 0) if r is not None else 0
        out[name] = LookupProfile(names, n, n * (ROW_OVERHEAD_BYTES + 8 * (len(names) + 2)) + var)
    return out


def winning_rows(raw: DataFrame, header_key: str = HEADER_KEY) -> DataFrame:
    """Per key (header excluded) the row with the highest entry_no, with ``n_rows`` and ``empty``.

    ``max(struct(entry_no, values))`` is a partially aggregated group-by: repeated keys
    collapse map-side before the shuffle.
    """
    return (
        raw.where(F.col("lookup_key") != header_key)
        .groupBy("lookup_key")
        .agg(
            F.max(F.struct("entry_no", "values")).alias("w"),
            F.count(F.lit(1)).cast("int").alias("n_rows"),
            F.min(F.coalesce(F.to_json("values"), F.lit("null"))).alias("_lo"),
            F.max(F.coalesce(F.to_json("values"), F.lit("null"))).alias("_hi"),
        )
        .select(
            "lookup_key",
            F.col("w.entry_no").alias("entry_no"),
            F.col("w.values").alias("values"),
            "n_rows",
            (F.col("_lo") != F.col("_hi")).alias("values_differ"),
            (F.col("w.values").isNull() | (F.size("w.values") == 0)).alias("empty"),
        )
    )


def lookup_entries(raw: DataFrame, header_key: str = HEADER_KEY) -> DataFrame:
    """Keys that have an entry: ``(lookup_key, entry_no, values)``, one row per key."""
    return winning_rows(raw, header_key).where(~F.col("empty")).select("lookup_key", "entry_no", "values")


def entry_changes(raw: DataFrame, late: DataFrame, header_key: str = HEADER_KEY) -> DataFrame:
    """Keys whose entry differs once the rows of ``late`` have joined those of ``raw``: ``(lookup_key, change)``.

    ``change`` is 'added', 'removed' (the winning late row is NULL or empty) or 'changed'. A late row
    with a lower entry_no than one already there changes nothing.
    """
    columns = ["lookup_key", "entry_no", "values"]
    rows = raw.select(*columns, F.lit(False).alias("late")).unionByName(late.select(*columns, F.lit(True).alias("late")))
    entry = F.struct("entry_no", "values")
    states = rows.where(F.col("lookup_key") != header_key).groupBy("lookup_key").agg(
        F.max(F.when(~F.col("late"), entry))["values"].alias("before"), F.max(entry)["values"].alias("after")
    )
    had, has = (F.coalesce(F.size(c) > 0, F.lit(False)) for c in ("before", "after"))
    change = (
        F.when(~had & has, "added").when(had & ~has, "removed").when(had & has & ~F.col("before").eqNullSafe(F.col("after")), "changed")
    )
    return states.select("lookup_key", change.alias("change")).where("change IS NOT NULL")


def attribute_table(
    raw: DataFrame,
    names: list[str] | None = None,
    numeric: bool = False,
    key_alias: str = "lookup_key",
    header_key: str = HEADER_KEY,
) -> DataFrame:
    """Entries widened to one column per attribute name, by position.

    Positions beyond a list are NULL. With ``numeric``, text that is no plain number
    ('NaN', '-') becomes NULL and the rest doubles; otherwise values stay text.
    """
    if names is None:
        names = header_names(raw, header_key)
    entries = lookup_entries(raw, header_key)
    cols = []
    for i, name in enumerate(names):
        v = F.get(F.col("values"), i)
        cols.append((plain_number(v) if numeric else v).alias(name))
    return entries.select(F.col("lookup_key").alias(key_alias), *cols)


def long_attributes(raw: DataFrame, lookup: str, header_key: str = HEADER_KEY) -> DataFrame:
    """One row per entry and value position: ``(lookup, lookup_key, position, column_name, value, entry_no)``.

    Position names come from the header row, exploded and joined on position; a position
    beyond the header has no name. The header is a single row, so its exploded form is as
    small as one entry and is broadcast.
    """
    header = (
        raw.where(F.col("lookup_key") == header_key)
        .groupBy()
        .agg(F.max(F.struct("entry_no", "values")).alias("w"))
        .select(F.posexplode("w.values").alias("position", "column_name"))
    )
    entries = lookup_entries(raw, header_key).select(
        "lookup_key", "entry_no", F.posexplode("values").alias("position", "value")
    )
    return entries.join(F.broadcast(header), "position", "left").select(
        F.lit(lookup).alias("lookup"),
        "lookup_key",
        F.col("position").cast("int").alias("position"),
        "column_name",
        "value",
        "entry_no",
    )


def repeated_keys(raw: DataFrame, lookup: str, header_key: str = HEADER_KEY) -> DataFrame:
    """Keys stored more than once, which entry wins, and whether the copies disagree."""
    return (
        winning_rows(raw, header_key)
        .where(F.col("n_rows") >= 2)
        .select(
            F.lit(lookup).alias("lookup"),
            "lookup_key",
            "n_rows",
            F.col("entry_no").alias("winning_entry_no"),
            F.col("empty").alias("winner_empty"),
            "values_differ",
        )
    )


def count_repeated_keys(raws: dict[str, DataFrame], header_key: str = HEADER_KEY) -> int:
    """How many keys, over all the given lookups, are stored more than once (header excluded).

    One partially aggregated count per (lookup, key) over a union of the key columns; only
    the total reaches the driver.
    """
    if not raws:
        return 0
    parts = [raw.select(F.lit(name).alias("_lookup"), "lookup_key") for name, raw in raws.items()]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    per_key = keys.where(F.col("lookup_key") != header_key).groupBy("_lookup", "lookup_key").count()
    return per_key.where(F.col("count") > 1).count()


def repeated_key_entries(raw: DataFrame, lookup: str, header_key: str = HEADER_KEY) -> DataFrame:
    """Every stored row of a key that occurs more than once: ``(lookup, lookup_key, entry_no, wins)``.

    Repeated keys are found by a partially aggregated count, then their rows are taken back
    by a semi join, so no key's rows are ever collected into one list.
    """
    rows = raw.where(F.col("lookup_key") != header_key)
    repeated = rows.groupBy("lookup_key").agg(
        F.count(F.lit(1)).alias("_n"), F.max("entry_no").alias("_winner")
    ).where(F.col("_n") > 1)
    return rows.join(repeated, "lookup_key").select(
        F.lit(lookup).alias("lookup"),
        "lookup_key",
        "entry_no",
        (F.col("entry_no") == F.col("_winner")).alias("wins"),
    )
