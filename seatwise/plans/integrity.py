"""Audit of the published star: does every key of the fact lead to the right member?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seatwise.functions import epoch_micros
from seatwise.plans.gold import LOOKUPS
from seatwise.plans.refresh import GOLD, SILVER, refresh_layers, star_tables
from seatwise.schemas import GOLD_TABLES
from seatwise.sources.lake import Lake, default_lake_root


class BrokenStar(RuntimeError):
    """A fact row's key doesn't lead to the member that its attempt names."""


def star_integrity(star: dict[str, DataFrame], attempts: DataFrame) -> DataFrame:
    """Per dimension: members, fact rows whose key leads to the member with their attempt's
    value (linked), fact rows without a key whose value no member has (unlinked), all other
    fact rows (broken), and members that no fact row refers to.

    Each fact row gives a (key, value) pair per dimension, as each member does.  Equal pairs are
    counted together first, so a hot course is one row by then; these counts, without the values,
    are added up by key.  A key that several members share leads to none of them; a fact row
    without an attempt is broken."""
    numbers = {"dim_time": epoch_micros, "dim_student": F.col}   # compared as numbers, which move in fewer bytes than texts
    position = {name: i for i, name in enumerate(LOOKUPS)}

    def pair(name: str, value: str, key: str) -> Column:
        number = numbers[name](value).cast("long") if name in numbers else F.lit(None).cast("long")
        text = F.lit(None).cast("string") if name in numbers else F.col(value)
        return F.struct(F.lit(position[name]).alias("dimension"), F.col(key).cast("long").alias("key"), number.alias("number"), text.alias("text"))

    keys = [key for _, _, key in LOOKUPS.values()]
    named = attempts.select("attempt_id", F.lit(True).alias("known"), *[column for column, _, _ in LOOKUPS.values()])
    rows = star["fact_attempts"].select("attempt_id", *keys).join(named, "attempt_id", "left")
    facts = rows.select(F.lit(False).alias("member"), "known", F.inline(F.array(*[pair(name, column, key) for name, (column, _, key) in LOOKUPS.items()])))
    members = [star[name].select(F.lit(True).alias("member"), F.lit(False).alias("known"), pair(name, member, key).alias("p")).select("member", "known", "p.*")
               for name, (_, member, key) in LOOKUPS.items()]
    pairs = reduce(DataFrame.unionAll, members, facts).groupBy("dimension", "key", "number", "text").agg(
        F.count_if("member").alias("members"), F.count_if("known").alias("known"), F.count_if(~F.col("member")).alias("rows"))

    # by key: who holds it and how many fact rows name that member; by value: is there a member for fact rows without a key
    has_key, held, none = F.col("key").isNotNull(), F.col("members") > 0, F.lit(0).cast("long")
    by_key = F.when(has_key, F.struct("key", none.alias("keyless"), F.lit(None).cast("long").alias("number"), F.lit(None).cast("string").alias("text"),
                                      "members", F.when(held, F.col("known")).otherwise(none).alias("known"), "rows"))
    by_value = F.when(held | ~has_key, F.struct(F.lit(None).cast("long").alias("key"), F.when(has_key, none).otherwise(F.col("members")).alias("keyless"), "number", "text",
                                                "members", F.when(has_key, none).otherwise(F.col("known")).alias("known"),
                                                F.when(has_key, none).otherwise(F.col("rows")).alias("rows")))
    sums = (pairs.select("dimension", F.inline(F.array_compact(F.array(by_key, by_value)))).groupBy("dimension", "key", "number", "text")
            .agg(*[F.sum(c).alias(c) for c in ("members", "keyless", "known", "rows")]))
    found = sums.select(
        "dimension", "rows", F.when(has_key, none).otherwise(F.col("members")).alias("members"),
        F.when(has_key & (F.col("members") == 1), F.col("known")).otherwise(none).alias("linked_rows"),
        F.when(~has_key & ~held, F.col("known")).otherwise(none).alias("unlinked_rows"),
        F.when(~has_key, F.col("keyless")).when(F.col("rows") == 0, F.col("members")).otherwise(none).alias("unused_members"))
    counts = ["members", "linked_rows", "unlinked_rows", "rows", "unused_members"]
    totals = found.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in counts])
    every = star["fact_attempts"].sparkSession.createDataFrame([(i, name) for name, i in position.items()], "dimension int, name string")
    out = every.join(totals, "dimension", "left").select(F.col("name").alias("dimension"), *[F.coalesce(c, none).alias(c) for c in counts])
    return out.select("dimension", "members", "linked_rows", "unlinked_rows",
                      (F.col("rows") - F.col("linked_rows") - F.col("unlinked_rows")).alias("broken_rows"), "unused_members")


def star_integrity_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Audit the newest published star against the Silver attempts that it was built from.

    The report is published in the lake's `audits` layer; then the run fails if a key is broken."""
    gold = lake.latest(GOLD, tuple(GOLD_TABLES))
    silver = {snap.snapshot: snap for snap in lake.snapshots(SILVER)}.get(gold.meta.get("silver_snapshot")) if gold else None
    report = star_integrity(star_tables(lake, gold), lake.read(SILVER, "attempts", silver))
    stored = lake.read("audits", "star_integrity", lake.publish("audits", {"star_integrity": report.coalesce(1)}, {"gold_snapshot": gold.snapshot}))
    broken = stored.where("broken_rows > 0").collect()
    if broken:
        raise BrokenStar("; ".join(f"{r.dimension}: {r.broken_rows} broken rows" for r in broken))
    return stored


def star_integrity_report_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Audit what is published; where nothing is yet, both layers are refreshed first."""
    lake = Lake(spark, default_lake_root(spark, raw_root))
    if lake.latest(GOLD, tuple(GOLD_TABLES)) is None:
        refresh_layers(spark, raw_root, lake.root)
    return star_integrity_report(spark, lake)
