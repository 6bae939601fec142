"""Enrich measurement rows from keyed lookups with many-to-one left joins.

A missing or empty entry keeps the row and adds NULL attributes, so enrichment never
changes the row count. Each lookup is reduced to one row per key before it is joined, and
broadcast only when its measured size is bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.functions.keys import composite_key
from quench.operators.joins import DEFAULT_BROADCAST_MAX_BYTES, HEAVY_SHARE, fits_broadcast, heavy_keys, join_unique
from quench.operators.lookups import LookupProfile, attribute_table, lookup_profiles
from quench.schema import LOOKUP_KEYS, LOOKUP_ORDER, NUMERIC_LOOKUPS
from quench.session import store

#: Column with all lookup key columns of a row as one text.
KEYS = "_lookup_keys"


@dataclass
class Dimension:
    """A lookup reduced to one row per key, with its attribute columns named for the facts."""

    lookup: str
    key_columns: list[str]
    table: DataFrame
    key_alias: str
    attributes: list[str]
    broadcast: bool
    rows: int


def dimension(
    raw_lookup: DataFrame,
    lookup: str,
    key_columns: list[str],
    existing_columns: list[str],
    names: list[str] | None = None,
    numeric: bool = False,
    broadcast_max_bytes: int | None = DEFAULT_BROADCAST_MAX_BYTES,
    profile: LookupProfile | None = None,
) -> Dimension:
    """Build a lookup's dimension once: deduplicated, widened, and marked for broadcast if small.

    ``profile`` (from :func:`~quench.operators.lookups.lookup_profiles`, which profiles several
    lookups in one scan) gives the header names and the size bound; without it the lookup is
    profiled on its own. Explicit ``names`` override the header's. The dimension is broadcast
    only when its proven size bound is at most ``broadcast_max_bytes``; otherwise the join
    shuffles. Attribute names clashing with an existing fact column are prefixed with the
    lookup's name.
    """
    if profile is None:
        profile = lookup_profiles({lookup: raw_lookup})[lookup]
    if names is None:
        names = profile.names
    existing = {c.lower() for c in existing_columns}
    out_names = [f"{lookup}_{n}" if n.lower() in existing else n for n in names]
    key_alias = f"_{lookup}_key"
    dim = attribute_table(raw_lookup, names=names, numeric=numeric, key_alias=key_alias)
    dim = dim.select(key_alias, *[F.col(f"`{n}`").alias(o) for n, o in zip(names, out_names)])
    dim = dim.withColumn(f"_{lookup}_found", F.lit(True))
    small = broadcast_max_bytes is not None and 0 < broadcast_max_bytes and profile.size_bound <= broadcast_max_bytes
    return Dimension(lookup, key_columns, dim, key_alias, out_names, small, profile.rows)


def join_dimension(facts: DataFrame, dim: Dimension, matched_column: str | None = None, heavy: list | None = None) -> DataFrame:
    """Left-join a dimension by the '-' joined key of its key columns; the row count never changes.

    A dimension too large to broadcast is joined by a shuffle that spreads keys with many rows
    (``heavy``, if they are known).
    """
    keyed = facts.withColumn(dim.key_alias, composite_key(*dim.key_columns))
    joined = join_unique(keyed, dim.table, dim.key_alias, dim.broadcast, heavy)
    found = f"_{dim.lookup}_found"
    if matched_column:
        joined = joined.withColumn(matched_column, F.coalesce(F.col(found), F.lit(False)))
    return joined.drop(dim.key_alias, found)


def with_keys(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``KEYS``, which is equal exactly where all ``columns`` are, NULLs included."""
    # The lengths tell where each part ends, and -1 that it is NULL.
    return rows.withColumn(KEYS, F.concat_ws(":", *[F.coalesce(F.length(c), F.lit(-1)) for c in columns], *columns))


def distinct_keys(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, list]:
    """The stored table ``(KEYS, columns…, count)`` of the keys that ``rows`` have, and the few with a large share of the rows."""
    keys = store(with_keys(rows.groupBy(*columns).count(), columns), "lookup-keys")
    total = keys.agg(F.sum("count")).first()[0] or 0
    return keys, [r[0] for r in keys.where(F.col("count") > HEAVY_SHARE * total).select(KEYS).collect()]


def join_to_keys(keys: DataFrame, dimensions: list[Dimension], matched: bool = False) -> DataFrame:
    """Left-join all dimensions to a stored table of keys, with a flag ``<lookup>_matched`` each if asked."""
    heavy = {}
    for d in dimensions:
        heavy[d.lookup] = [] if d.broadcast else heavy_keys(keys.select(composite_key(*d.key_columns).alias(d.key_alias)), d.key_alias)
    for d in dimensions:
        keys = join_dimension(keys, d, f"{d.lookup}_matched" if matched else None, heavy[d.lookup])
    return keys


def join_dimensions(facts: DataFrame, dimensions: list[Dimension], keyed: DataFrame | None = None) -> DataFrame:
    """Left-join all dimensions; the row count never changes.

    If one is too large to broadcast, they are joined to the distinct keys of the facts first, and
    what was found to the facts, whose wide rows are thus shuffled once however many lookups there
    are. The key columns come back with what was found, so that these rows carry them only once.
    ``keyed`` may name other rows with at least the same keys that are cheaper to read.
    """
    if all(d.broadcast for d in dimensions):
        for d in dimensions:
            facts = join_dimension(facts, d)
        return facts
    columns = list(dict.fromkeys(c for d in dimensions for c in d.key_columns))
    keys, heavy = distinct_keys(facts if keyed is None else keyed, columns)
    found = store(join_to_keys(keys.drop("count"), dimensions), "lookup-values")
    joined = join_unique(with_keys(facts, columns).drop(*columns), found, KEYS, fits_broadcast(found), heavy)
    return joined.select(*[F.col(f"`{c}`") for c in facts.columns + [a for d in dimensions for a in d.attributes]])


def attach_lookup(
    facts: DataFrame,
    raw_lookup: DataFrame,
    lookup: str,
    key_columns: list[str],
    names: list[str] | None = None,
    numeric: bool = False,
    matched_column: str | None = None,
    broadcast_max_bytes: int | None = DEFAULT_BROADCAST_MAX_BYTES,
    profile: LookupProfile | None = None,
) -> DataFrame:
    """Left-join one lookup's attributes onto ``facts`` by the '-' joined key of ``key_columns``.

    ``matched_column``, when given, names a boolean telling whether an entry was found.
    """
    dim = dimension(raw_lookup, lookup, key_columns, facts.columns, names, numeric, broadcast_max_bytes, profile)
    return join_dimension(facts, dim, matched_column)


def enrich_available(
    facts: DataFrame,
    lookups: dict[str, DataFrame],
    keys: dict[str, list[str]] = LOOKUP_KEYS,
    order: list[str] = LOOKUP_ORDER,
    numeric: set[str] = NUMERIC_LOOKUPS,
    names: dict[str, list[str]] | None = None,
    broadcast_max_bytes: int | None = DEFAULT_BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Attach every lookup whose key columns all exist in ``facts``, in ``order``.

    With all three key columns every lookup applies; with grade and heat only chemistry;
    with grade and treatment only heat treatment; otherwise the rows pass unchanged.
    """
    present = set(facts.columns)
    applicable = [n for n in order if n in lookups and set(keys[n]) <= present]
    profiles = lookup_profiles({n: lookups[n] for n in applicable})
    out = facts
    for lookup in applicable:
        out = attach_lookup(
            out,
            lookups[lookup],
            lookup,
            keys[lookup],
            names=(names or {}).get(lookup),
            numeric=lookup in numeric,
            broadcast_max_bytes=broadcast_max_bytes,
            profile=profiles[lookup],
        )
    return out
