"""Published per-target tables that follow new measurements and new lookup entries by appended changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.functions.cells import is_present
from quench.functions.keys import composite_key
from quench.operators.enrich import KEYS, distinct_keys, with_keys
from quench.operators.joins import fits_broadcast, join_unique
from quench.operators.lookups import entry_changes
from quench.operators.reshape import split_by_target
from quench.operators.upsert import VersionedTable
from quench.operators.versions import current_versions
from quench.plans.tidy import LOOKUP_ATTRIBUTES, TIDY_COLUMNS, enrich_specimens, specimen_dimensions
from quench.schema import LOOKUP_KEYS, LOOKUP_ORDER, SPECIMEN_COLUMNS, SPECIMEN_TARGETS
from quench.session import store


class PublishedTargets:
    """Enriched current specimens under ``root``, read as one table per measured property.

    Each stored row carries the version ``(recorded_at, lookup rows known)``. A correction of a
    specimen thus replaces its earlier rows, and of equal records the one enriched with more lookup
    entries counts. ``lookups`` are all entries known so far; entries are only ever added.
    """

    def __init__(self, spark: SparkSession, root: str, lookups: dict[str, DataFrame]):
        self.table = VersionedTable(spark, root, version="_version", counted=False)
        self._use(lookups)

    def _use(self, lookups: dict[str, DataFrame]) -> None:
        self.lookups = lookups
        self.dimensions = specimen_dimensions(lookups)
        self.entries = sum(d.rows for d in self.dimensions)

    def _enriched(self, specimens: DataFrame, keyed: DataFrame) -> DataFrame:
        rows = enrich_specimens(specimens, self.lookups, self.dimensions, keyed).select(*SPECIMEN_COLUMNS, *LOOKUP_ATTRIBUTES)
        return rows.withColumn("_version", F.struct("recorded_at", F.lit(self.entries).cast("long").alias("entries")))

    def add_specimens(self, batch: DataFrame, batch_id: str) -> None:
        """Publish a batch of new, corrected, late or repeated measurements; the same batch again changes nothing."""
        self.table.merge(self._enriched(current_versions(batch), batch), f"specimens-{batch_id}", settled=True)

    def add_entries(self, late: dict[str, DataFrame]) -> DataFrame:
        """Take new or corrected lookup entries into the published tables and list the specimens affected.

        One row per specimen with a measured value and lookup whose entry is new, gone or another:
        ``(specimen_id, lookup, change, n_targets)``. Only these specimens are enriched and written again.
        """
        changes = None
        for name in LOOKUP_ORDER:
            if name in late:
                found = entry_changes(self.lookups[name], late[name]).select(_entry(F.lit(name), F.col("lookup_key")), "change")
                changes = found if changes is None else changes.unionByName(found)
        changes = store(changes, "entry-changes")
        n_targets = sum(is_present(t).cast("int") for t in SPECIMEN_TARGETS)
        keys = F.array(*[F.struct(F.lit(n).alias("lookup"), composite_key(*LOOKUP_KEYS[n]).alias("lookup_key")) for n in LOOKUP_ORDER])
        columns = ["grade", "heat_no", "treatment_no"]
        current = self.table.current().withColumn("n_targets", n_targets).where("n_targets > 0")
        current = store(current.select("specimen_id", "n_targets", *columns), "current-keys")
        # Changes are looked up once for all specimens with the same keys.
        distinct, heavy = distinct_keys(current, columns)
        keyed = distinct.select(KEYS, F.inline(keys)).where("lookup_key IS NOT NULL")
        keyed = keyed.withColumn("_entry", _entry(F.col("lookup"), F.col("lookup_key"))).drop("lookup_key")
        changed = join_unique(keyed, changes, "_entry", fits_broadcast(changes)).where("change IS NOT NULL")
        changed = store(changed.groupBy(KEYS).agg(F.collect_list(F.struct("lookup", "change")).alias("found")), "changed-keys")
        affected = join_unique(with_keys(current, columns).drop(*columns), changed, KEYS, fits_broadcast(changed), heavy)
        affected = affected.where("found IS NOT NULL").select("specimen_id", "n_targets", F.inline("found"))
        affected = store(affected.select("specimen_id", "lookup", "change", "n_targets"), "affected-specimens")

        self._use({n: raw.unionByName(late[n]) if n in late else raw for n, raw in self.lookups.items()})
        again = self.table.current().select(*SPECIMEN_COLUMNS).join(affected.select("specimen_id"), "specimen_id", "left_semi")
        self.table.merge(self._enriched(again, current), f"entries-{self.entries}", settled=True)
        return affected

    def by_target(self) -> DataFrame:
        """The per-target tables as they stand: one row per current specimen and property with a value."""
        return split_by_target(self.table.current().drop("_version"), SPECIMEN_TARGETS).select(*TIDY_COLUMNS)


def _entry(lookup, key):
    return F.concat(lookup, F.lit(":"), key).alias("_entry")
