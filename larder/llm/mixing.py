"""Mixing document sources to target weights.

Sources in code-point order, NULL last, weigh 1, 2 and 3 in turn and share as
many words as all documents have; no source gives more than ``MOST`` times its
own, and what it cannot take goes to the others by weight.  A document should
then occur ``target / source size`` times, which is seldom a whole number.

The fractions are settled by pivotal rounding.  Two documents exchange
probability, weighted by their sizes, until one of them is certainly in or
out; a random choice of the direction keeps each document's expected copies.
The exchange runs in small groups, whose one open document each moves up a
tree until one is left in each source, which goes to the nearer side.  So a
source misses its target by half the size of one document at most.  Random numbers are hashes of the documents:
reruns agree.

NULL and empty texts have size 0 and are taken once at most.  Rows that agree
in every column are counted first and share their copies evenly.  Long texts
count as any other, and an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from larder.llm.text import words
from larder.session import checkpoint_root
from larder.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST = 3
FAN_IN_BITS = 5


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row of ``source`` and ``source_size`` per source."""
    parts = sizes.repartitionByRange(F.asc_nulls_last("source")).withColumn("_part", F.spark_partition_id())
    parts = parts.checkpoint()
    before = parts.groupBy("_part").count().select(
        "_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS)).cast("int"))
    weighed = parts.join(before, "_part").select("source", "source_size", weight.alias("_weight")).checkpoint()

    most = F.lit(MOST) * F.col("source_size")
    total, share = weighed.agg(F.sum("source_size"), F.sum("_weight")).first()
    level = (total or 0) / (share or 1)
    while total:
        full = most <= F.lit(level) * F.col("_weight")
        used, share = weighed.agg(F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("_weight")))).first()
        raised = (total - used) / share if share else level
        if raised <= level:
            break
        level = raised
    return weighed.select("source", "source_size",
                          F.least(most.cast("double"), F.lit(float(level)) * F.col("_weight")).alias("target"))


def exchange(held: Column, other: Column) -> Column:
    """One pivotal step between two documents: the open one, and the settled one with its outcome."""
    room, mass = held["size"] * (1 - held["p"]), held["size"] * held["p"]
    other_room, other_mass = other["size"] * (1 - other["p"]), other["size"] * other["p"]
    up, down = F.least(room, other_mass), F.least(mass, other_room)
    raise_held = other["u"] * (up + down) < down

    def left(document: Column, p: Column) -> Column:
        return document.withField("p", p)

    def outcome(document: Column, taken: int, opened: Column) -> Column:
        return F.struct(opened.alias("open"), left(document, F.lit(float(taken))).alias("settled"))

    return (F.when(raise_held & (room <= other_mass), outcome(held, 1, left(other, other["p"] - room / other["size"])))
            .when(raise_held, outcome(other, 0, left(held, held["p"] + other_mass / held["size"])))
            .when(mass <= other_room, outcome(held, 0, left(other, other["p"] + mass / other["size"])))
            .otherwise(outcome(other, 1, left(held, held["p"] - other_room / held["size"]))))


def round_shares(items: DataFrame) -> DataFrame:
    """Settle ``p`` of every item as 0 or 1, keeping the sum of ``size * p`` of each source.

    ``items`` has ``source``, ``key`` (hashes that tell items apart), ``size``
    above 0 and ``p`` between 0 and 1; the result adds no column.
    """
    fields = ["size", "key", "p"]
    opened = items.select("source", *fields).checkpoint()
    bits = max(0, opened.count().bit_length() - FAN_IN_BITS)
    settled = []
    for level in range(64):
        group = F.shiftrightunsigned(F.xxhash64("key"), 64 - bits) if bits else F.lit(0).cast("long")
        chance = (F.pmod(F.xxhash64("key", F.lit(level)), F.lit(1 << 52)) / F.lit(float(1 << 52))).alias("u")
        members = F.sort_array(F.collect_list(F.struct(*fields, chance)), asc=False)
        none = F.filter(F.col("members"), lambda _: F.lit(False))
        state = F.aggregate(
            F.slice(F.col("members"), F.lit(2), F.size("members")),
            F.struct(F.col("members")[0].alias("open"), none.alias("settled")),
            lambda acc, item: F.transform(F.array(exchange(acc["open"], item)), lambda step: F.struct(
                step["open"].alias("open"), F.concat(acc["settled"], F.array(step["settled"])).alias("settled")))[0])
        groups = opened.groupBy("source", group.alias("_group")).agg(members.alias("members"))
        done = groups.select("source", state.alias("s")).checkpoint()
        settled.append(done.select("source", F.explode("s.settled").alias("i")))
        last = done.select("source", F.col("s.open").alias("i"))
        if not bits:
            chosen = F.round("i.p")
            settled.append(last.select("source", F.col("i").withField("p", chosen).alias("i")))
            break
        opened = last.select("source", *[f"i.{name}" for name in fields])
        bits = max(0, bits - FAN_IN_BITS)
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select("source", *[f"i.{name}" for name in fields])


def row_key(docs: DataFrame) -> Column:
    """Two 64-bit hashes over all columns, equal for equal rows only.  NULLs count, though hashes skip them."""
    values = [F.to_json(F.struct(name)) if kind.startswith(("map", "array", "struct")) else F.col(name)
              for name, kind in docs.dtypes]
    nulls = F.array(*[value.isNull() for value in values])
    return F.struct(F.xxhash64(nulls, *values).alias("one"), F.xxhash64(F.lit(1), nulls, *values).alias("other"))


def mixing_plan(docs: DataFrame, *keep: str, text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    One row for each different row of ``docs``: ``key`` (see ``row_key``), the
    ``keep`` columns, ``rows`` (how many rows agree), ``copies`` (of them all),
    ``size``, ``source_size`` and ``target``.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(row_key(docs).alias("key"), F.col(source).alias("source"), *keep,
                        F.size(words(F.col(text))).cast("long").alias("size"))
    sized = sized.groupBy(*sized.columns).agg(F.count("*").alias("rows")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")))
    targets = targets.withColumnRenamed("source", "_source")
    wanted = F.when(F.col("source_size") > 0, F.col("rows") * F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
               .withColumn("_whole", F.floor(wanted)).withColumn("p", wanted - F.col("_whole")))
    open_ones = (F.col("p") > 0) & (F.col("size") > 0)
    rounded = round_shares(planned.where(open_ones)).select("key", F.col("p").cast("long").alias("_more"))
    copies = F.col("_whole") + F.coalesce(F.col("_more"), F.lit(0))
    return planned.join(rounded, "key", "left").select(
        "key", "source", *keep, "rows", copies.alias("copies"), "size", "source_size", "target")


def mix(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    plan = mixing_plan(docs, text=text, source=source).where("copies > 0").select(
        F.col("key").alias("_key"), F.col("rows").alias("_rows"), F.col("copies").alias("_copies"))
    taken = docs.select(F.struct("*").alias("_doc"), row_key(docs).alias("_key")).join(plan, "_key")
    once = taken.where("_rows = 1").unionByName(taken.where("_rows > 1").dropDuplicates(["_key"]))
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    plan = mixing_plan(docs, "doc_id").withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    copies = F.floor(F.col("copies") / F.col("rows")) + (F.col("_row") <= F.col("copies") % F.col("rows")).cast("long")
    return plan.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"))
