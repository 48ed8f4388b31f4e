"""Warehouse modelling: a meeting mart with as-of snapshot dimensions,
conversion reports, an A/B comparison, a data-vault load, validity history
and an anchor decomposition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import bounded_broadcast, carry


def as_of_join(facts: DataFrame, snapshots: DataFrame, key: str, fact_time: str, report_time: str,
               suffix: str) -> DataFrame:
    """Attach to each fact the latest snapshot of its key reported on or before the fact time.

    Facts and snapshots are unioned and ordered by (key, time, snapshots
    first); each fact carries forward the last snapshot seen, with the
    skew-safe :func:`quarry.operators.ordering.carry`.  The work is linear in
    rows: no fact is ever paired with every snapshot of its key, and a hot key
    spreads over many tasks.
    Snapshot columns come out prefixed with ``suffix``; facts without an
    earlier snapshot (or with a NULL key or time) get NULLs.
    """
    cols = [c for c in snapshots.columns if c != key]
    snap_struct = F.struct(*[F.col(c).alias(f"{suffix}_{c}") for c in cols])
    fact_struct = F.struct(*[F.col(c) for c in facts.columns])
    snap_type = snapshots.select(snap_struct.alias("s")).schema["s"].dataType
    fact_type = facts.select(fact_struct.alias("f")).schema["f"].dataType
    snap_rows = snapshots.where(F.col(key).isNotNull() & F.col(report_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(report_time).alias("_t"), F.lit(0).alias("_kind"),
        snap_struct.alias("_snap"), F.lit(None).cast(fact_type).alias("_fact"),
    )
    fact_rows = facts.select(
        F.col(key).alias("_k"), F.col(fact_time).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(snap_type).alias("_snap"), fact_struct.alias("_fact"),
    )
    carried = carry(snap_rows.unionByName(fact_rows), "_k", ["_t", "_kind"], F.col("_snap"), "_last")
    return carried.where(F.col("_kind") == 1).select(
        "_fact.*", *[F.col(f"_last.{suffix}_{c}").alias(f"{suffix}_{c}") for c in cols]
    )


def meeting_mart(meetings: DataFrame, dims: dict[str, tuple[DataFrame, str]],
                 snapshots: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Meetings joined to plain dimensions (left joins on their keys) and to snapshot
    dimensions as of the meeting time."""
    out = meetings
    for name, (dim, key) in dims.items():
        out = out.join(dim, key, "left")
    for name, (snap, key, report_time) in snapshots.items():
        out = as_of_join(out, snap, key, "meeting_dt", report_time, name)
    return out


def sales_conversion(meetings: DataFrame, by: str = "manager_id", sale: int = 4, results: int = 4) -> DataFrame:
    """Meetings, count per result and the share ending in a sale, per group."""
    return meetings.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_meetings"),
        *[F.count_if(F.col("result") == r).alias(f"n_result_{r}") for r in range(1, results + 1)],
        F.try_divide(F.count_if(F.col("result") == sale).cast("double"), F.count(F.lit(1))).alias("conversion"),
    )


def ab_conversion(meetings: DataFrame, arm: str = "arm", sale: int = 4) -> DataFrame:
    """Conversion of arm 0 (rules) against arm 1 (model) with a two-proportion z score."""
    is_sale = F.col("result") == sale
    row = meetings.where(F.col(arm).isNotNull()).agg(
        F.count_if(F.col(arm) == 0).alias("n_rules"),
        F.count_if((F.col(arm) == 0) & is_sale).alias("sales_rules"),
        F.count_if(F.col(arm) == 1).alias("n_model"),
        F.count_if((F.col(arm) == 1) & is_sale).alias("sales_model"),
    )
    p1 = F.try_divide(F.col("sales_rules").cast("double"), F.col("n_rules"))
    p2 = F.try_divide(F.col("sales_model").cast("double"), F.col("n_model"))
    pooled = F.try_divide((F.col("sales_rules") + F.col("sales_model")).cast("double"), F.col("n_rules") + F.col("n_model"))
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("n_rules")) + F.try_divide(F.lit(1.0), F.col("n_model"))))
    return row.select(
        "n_rules", "sales_rules", "n_model", "sales_model",
        p1.alias("conversion_rules"), p2.alias("conversion_model"),
        F.try_divide(p2 - p1, F.when(se > 0, se)).alias("z_score"),
    )


def manager_performance(mart: DataFrame, sale: int = 4) -> DataFrame:
    """Per manager: meetings, sales, conversion and actual against standard action time."""
    return mart.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("n_meetings"),
        F.count_if(F.col("result") == sale).alias("n_sales"),
        F.try_divide(F.count_if(F.col("result") == sale).cast("double"), F.count(F.lit(1))).alias("conversion"),
        F.avg("action_minutes").alias("avg_action_minutes"),
        F.avg("standard_minutes").alias("avg_standard_minutes"),
        F.try_divide(F.sum("action_minutes").cast("double"), F.sum("standard_minutes")).alias("actual_to_standard"),
    )


def hash_key(*cols: str) -> Column:
    """Deterministic hash of the columns' values.  Each value enters with its length, so NULL,
    an empty text and texts that hold the separator all give different hashes."""
    texts = [F.col(c).cast("string") for c in cols]
    return F.sha2(F.concat_ws("|", *[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _satellite_state(rows: DataFrame, key: str) -> DataFrame:
    """Per hub key, a summary of its set of attribute hashes that does not depend on row order."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("hashdiff")).alias("_state"))


def vault_load(source: DataFrame, hubs: dict[str, list[str]], links: dict[str, list[str]],
               satellites: dict[str, tuple[str, list[str]]], load_dttm: Column, source_id: str,
               existing: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Hubs (distinct business keys), links (distinct key combinations) and satellites
    (attributes per hub key), stamped with load time and source.

    Rows with a NULL in a business key have no hub row, so they enter no link or satellite
    either.  With ``existing`` tables, only new hub and link rows are returned, and the
    satellite rows of keys whose attributes differ from their latest load; a value that
    changes back is a change too.
    """
    existing = existing or {}

    def complete(keys: list[str]) -> DataFrame:
        return source.dropna(subset=keys)

    out: dict[str, DataFrame] = {}
    for name, keys in hubs.items():
        out[f"hub_{name}"] = complete(keys).select(hash_key(*keys).alias(f"{name}_hk"), *keys).distinct()
    for name, keys in links.items():
        out[f"link_{name}"] = complete(keys).select(
            hash_key(*keys).alias(f"{name}_hk"), *[hash_key(k).alias(f"{k}_hk") for k in keys]).distinct()
    for table in [t for t in out if t in existing]:
        key = out[table].columns[0]
        out[table] = out[table].join(existing[table].select(key), key, "left_anti")
    for name, (hub, attrs) in satellites.items():
        table, key = f"sat_{name}", f"{hub}_hk"
        rows = complete(hubs[hub]).select(hash_key(*hubs[hub]).alias(key), *attrs, hash_key(*attrs).alias("hashdiff")).distinct()
        if table in existing:
            stored = existing[table].select(key, "hashdiff", "load_dttm")
            newest = stored.groupBy(key).agg(F.max("load_dttm").alias("load_dttm"))
            latest = _satellite_state(stored.join(newest, [key, "load_dttm"]), key)
            changed = _satellite_state(rows, key).join(latest, [key, "_n", "_state"], "left_anti")
            rows = rows.join(changed.select(key), key, "left_semi")
        out[table] = rows
    return {t: df.withColumn("load_dttm", load_dttm).withColumn("source_id", F.lit(source_id)) for t, df in out.items()}


def vault_bridge(link: DataFrame, hubs: dict[str, DataFrame]) -> DataFrame:
    """The link's rows with the business keys of its hubs, so that reports read one table.

    ``hubs`` maps each hash column of the link to the hub it points to.
    """
    out = link.drop("load_dttm", "source_id")
    for column, hub in hubs.items():
        out = out.join(hub.drop("load_dttm", "source_id").withColumnRenamed(hub.columns[0], column), column)
    return out


def anchor_decompose(df: DataFrame, key: str, attributes: list[str], knots: list[str]) -> dict[str, DataFrame]:
    """Anchor (keys), one attribute table per column, and knot tables that give each
    distinct value of a knotted column a dense id."""
    out = {"anchor": df.select(key).distinct()}
    for a in attributes:
        if a in knots:
            values = df.select(F.col(a).alias("value")).where(F.col("value").isNotNull()).distinct()
            knot = values.select(hash_key("value").alias("knot_id"), "value")
            out[f"knot_{a}"] = knot
            out[f"attr_{a}"] = df.select(key, hash_key(a).alias("knot_id")).where(F.col(a).isNotNull())
        else:
            out[f"attr_{a}"] = df.select(key, a).where(F.col(a).isNotNull())
    return out


def anchor_rebuild(parts: dict[str, DataFrame], key: str, attributes: list[str], knots: list[str]) -> DataFrame:
    """Join the anchor model back into one wide table."""
    out = parts["anchor"]
    for a in attributes:
        if a in knots:
            knot = bounded_broadcast(parts[f"knot_{a}"])
            attr = parts[f"attr_{a}"].join(knot, "knot_id").select(key, F.col("value").alias(a))
        else:
            attr = parts[f"attr_{a}"]
        out = out.join(attr, key, "left")
    return out.select(key, *attributes)
