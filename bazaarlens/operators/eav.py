"""Making key/value attribute rows wide.

The shop stores each attribute of an order line (or a post) as its own text row
``(entity, meta_key, meta_value)``.  The reports read a *chain* of attributes:
for every value of a driving key (``_product_id``), one row per value of the
next key (``_qty``), then per such row one row per value of the key after it,
and so on.  A key that is missing yields a NULL and nulls every later key of
the chain; a key that is present with a NULL value yields NULL but does not
stop the chain.  Repeated keys fan out.

Instead of one self-join per key, every key of an entity is gathered in a
single aggregation keyed by the entity, so the attribute table is scanned and
shuffled once.  Two gatherings exist:

* ``attribute_sets`` keeps the distinct ``(key, value)`` pairs.  Consumers that
  only need distinct rows (the product and vendor reports) use it.  Its partial
  aggregation drops exact copies before the shuffle, so a burst of repeated
  rows never reaches one reducer.
* ``attribute_bags`` first counts each distinct ``(entity, key, value)`` (a
  partial aggregate that also collapses copies map-side) and then gathers the
  counted pairs.  Consumers that keep repeats use the counts as row weights and
  expand them only at the very end (``expand_counts``).

Both keep the per-entity arrays bounded by the number of *distinct* values an
entity has per key, which is a property of the shop's schema, not of the data
volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTRS = "attrs"


def attribute_sets(meta: DataFrame, entity: str, keys: Sequence[str]) -> DataFrame:
    """One row per entity: ``attrs`` = distinct (meta_key, meta_value) pairs of ``keys``."""
    return (
        meta.where(F.col("meta_key").isin(list(keys)))
        .groupBy(entity)
        .agg(F.collect_set(F.struct("meta_key", "meta_value")).alias(ATTRS))
    )


def attribute_bags(
    meta: DataFrame, entity: str, keys: Sequence[str], within: DataFrame | None = None
) -> DataFrame:
    """One row per entity: ``attrs`` = (meta_key, meta_value, n) with n = stored copies.

    ``within`` (optional, a DataFrame with the ``entity`` column) keeps only
    those entities; it is applied after copies are counted, so the semi-join
    shuffles at most one row per distinct attribute.
    """
    counted = (
        meta.where(F.col("meta_key").isin(list(keys)))
        .groupBy(entity, "meta_key", "meta_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if within is not None:
        counted = counted.join(within.select(entity), entity, "left_semi")
    return counted.groupBy(entity).agg(
        F.collect_list(F.struct("meta_key", "meta_value", "n")).alias(ATTRS)
    )


def rows_of_entities(meta: DataFrame, entity: str, wanted: DataFrame) -> DataFrame:
    """Attribute rows of the ``wanted`` entities only, filtered before anything is gathered.

    Spark broadcasts the ids when their measured size allows and shuffles by
    ``entity`` otherwise; the gathering that follows then reuses that
    partitioning.
    """
    return meta.join(wanted.select(entity), entity, "left_semi")


def values_of(attrs: Column, key: str) -> Column:
    """The elements of an attribute array that carry ``key``."""
    return F.filter(attrs, lambda x: x["meta_key"] == F.lit(key))


@dataclass(frozen=True)
class Link:
    """One key of an attribute chain.

    ``name`` is the output column, ``key`` the meta_key.  ``gate`` (optional)
    limits the link to rows where it holds; elsewhere the link yields NULL as if
    the key were missing.
    """

    name: str
    key: str
    gate: Column | None = None


def explode_chain(
    df: DataFrame,
    links: Sequence[Link],
    weighted: bool = False,
    weight: str = "weight",
    attrs: str = ATTRS,
) -> DataFrame:
    """Rebuild chained attribute rows from a gathered ``attrs`` array.

    The first link drives: entities without it give no rows.  Each later link
    gives one row per value, or one NULL row when the key is missing or the
    previous link is NULL-because-missing.  Output: the other columns of ``df``,
    one string column per link and, if ``weighted``, the product of the copy
    counts as ``weight`` (needs ``attribute_bags`` input).
    """
    if not links:
        raise ValueError("a chain needs at least its driving key")
    arr = F.col(attrs)
    slots = [f"__link{i}" for i in range(len(links))]
    out = df
    for i, link in enumerate(links):
        values = values_of(arr, link.key)
        if i == 0:
            if link.gate is not None:
                values = F.when(link.gate, values)
            out = out.withColumn(slots[i], F.explode(values))
            continue
        cond = F.col(slots[i - 1]).isNotNull()
        if link.gate is not None:
            cond = cond & link.gate
        out = out.withColumn(slots[i], F.explode_outer(F.when(cond, values)))
    keep = [F.col(c) for c in df.columns if c != attrs]
    values = [F.col(f"{slot}.meta_value").alias(link.name) for slot, link in zip(slots, links)]
    cols = keep + values
    if weighted:
        w = F.lit(1).cast("long")
        for slot in slots:
            w = w * F.coalesce(F.col(f"{slot}.n"), F.lit(1).cast("long"))
        cols.append(w.alias(weight))
    return out.select(*cols)


def expand_counts(df: DataFrame, weight: str = "weight", chunk: int = 4096) -> DataFrame:
    """Repeat each row ``weight`` times and drop the weight column.

    Each row is first cut into chunks of at most ``chunk`` copies, the chunks
    are hash-partitioned by (chunk number, row) so the chunks of a huge weight
    (a burst of stored copies) land in different tasks, and only then repeated.
    The shuffle carries the compact weighted rows, not the copies, and the
    input is computed once.
    """
    w = F.col(weight)
    cols = [c for c in df.columns if c != weight]
    last_chunk = F.floor((w - 1) / chunk).cast("long")
    chunks = df.where(w > 0).withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = chunks.repartition(parts, F.col("__chunk"), F.xxhash64(*[F.col(c) for c in cols]))
    size = F.least(F.lit(chunk).cast("long"), w - F.col("__chunk") * chunk).cast("int")
    return spread.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), size))).select(*cols)
