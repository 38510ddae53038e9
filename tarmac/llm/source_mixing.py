"""Interleave document sources by target weight with Pfair scheduling, in DataFrame operations alone."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F, Window


#: Far above the error of sums of doubles, far below the least part of a slot.
ROUNDING = 1e-7


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def slot_order(parts: Column, period: Column) -> Column:
    """Index of the source that gets each slot of one period.

    ``parts`` holds a struct per source: its ``share`` of a full period, and
    its ``quota``, the blocks it has for this one. Ideally all sources advance
    together at the pace of their shares until each has used up its quota. A
    block's release is the slot in which that ideal mixture begins it, and its
    deadline the slot by which it ends it. Every slot goes to the released
    block that is due first, so no source is ever a whole block off.
    """
    def reached(blocks: Column, share: Column) -> Column:
        """Slots filled when a source of this share has placed so many blocks."""
        return F.aggregate(parts, F.lit(0.0), lambda total, p: total + F.least(
            p["quota"].cast("double"), p["share"] * blocks / share))

    windows = F.transform(parts, lambda p: F.when(p["quota"] > 0, F.transform(
        F.sequence(_long(0), p["quota"] - 1), lambda n: F.struct(
            F.floor(reached(n, p["share"]) + ROUNDING).alias("release"),
            F.ceil(reached(n + 1, p["share"]) - ROUNDING).alias("due")))).otherwise(F.array()))

    def step(state: Column, slot: Column) -> Column:
        waiting = F.transform(state["windows"], lambda own, i: F.get(own, F.get(state["done"], i)))
        due = F.transform(waiting, lambda w: F.when(w["release"] <= slot, w["due"]))
        first = F.array_position(due, F.array_min(due)).cast("int") - 1
        return F.struct(F.transform(state["done"], lambda n, i: n + F.when(i == first, 1).otherwise(0)).alias("done"),
                        F.concat(state["slots"], F.array(first)).alias("slots"), state["windows"].alias("windows"))

    start = F.struct(F.transform(parts, lambda _: F.lit(0)).alias("done"),
                     F.array().cast("array<int>").alias("slots"), windows.alias("windows"))
    return F.aggregate(F.sequence(_long(0), period - 1), start, step, lambda state: state["slots"])


def _timetable(sizes: DataFrame, shares: dict[str, int] | None, period: int) -> DataFrame:
    """Slots of every source in every stretch of cycles during which the same blocks are left per cycle.

    In each cycle a source places ``share`` blocks until it has no more. The
    number of cycles grows with the data, but the stretches don't: a source
    changes its part at most twice, for its last cycle and after it.
    """
    size = F.col("blocks")
    if shares is None:
        root = F.sqrt(size.cast("double"))
        share = F.round(period * root / F.sum(root).over(Window.partitionBy())).cast("bigint")
    elif not shares:
        share = _long(1)
    else:
        given = F.create_map(*(F.lit(x) for pair in shares.items() for x in (f"={pair[0]}", int(pair[1]))))
        share = F.coalesce(F.try_element_at(given, F.col("mix source")).cast("bigint"), _long(1))
    sources = F.sort_array(F.collect_list(F.struct("mix source", "blocks", "share")))
    changes = F.array_sort(F.array_distinct(F.flatten(F.transform("sources", lambda s: F.array(
        _long(0), F.floor(s["blocks"] / s["share"]), F.floor(s["blocks"] / s["share"]) + 1)))))
    left = F.transform("sources", lambda s: F.struct(s["share"].alias("share"), F.least(s["share"], F.greatest(
        _long(0), s["blocks"] - F.col("first") * s["share"])).alias("quota")))
    add = lambda total, n: total + n
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (sizes.withColumn("share", F.greatest(_long(1), share)).agg(sources.alias("sources"))
            .withColumn("changes", changes)
            .select("sources", "changes", F.explode("changes").alias("first"))
            .repartition(tasks, "first")  # each stretch is scheduled by itself
            .withColumn("parts", left)
            .withColumn("period", F.aggregate(F.transform("parts", lambda p: p["quota"]), _long(0), add)).where("period > 0")
            .withColumn("start", F.aggregate(F.transform("sources", lambda s: F.least(
                s["blocks"], F.col("first") * s["share"])), _long(0), add))
            .withColumn("next", F.array_min(F.filter("changes", lambda c: c > F.col("first"))))
            .withColumn("order", slot_order(F.col("parts"), F.col("period")))
            .select("first", "next", "start", "period", "order", F.posexplode("sources").alias("i", "source"))
            .select("source.*", "first", "next", "start", "period", F.filter(
                F.transform("order", lambda owner, slot: F.when(owner == F.col("i"), slot)),
                lambda slot: slot.isNotNull()).alias("slots"))
            .where(F.size("slots") > 0))


def mix_positions(docs: DataFrame, *, source_column: str = "source", id_column: str = "doc_id",
                  shares: dict[str, int] | None = None, period: int = 1000, block_rows: int = 1,
                  bucket_rows: int = 10_000) -> DataFrame:
    """Give every row its place in the mixture: adds ``mix_position`` and ``mix_share``.

    ``shares`` are the target weights as whole numbers; a source without one
    has 1. By default a source's share of about ``period`` is in proportion to
    the square root of its size, which lifts small sources. Each source's rows
    are dealt out in blocks of ``block_rows``, in an order drawn by hashing.
    While all sources last, every prefix of the mixture holds each source's
    share to within one block; once one is used up, the others go on in
    proportion. All rows are kept, each once.

    Positions are distinct and start at 0; they have gaps only where a last
    block is not full. A null source is a source of its own. Repeated rows and
    null ids get positions of their own. An empty table gives no rows. Columns
    named ``mix_position`` or ``mix_share`` are replaced. The schedule's cost
    is the number of sources times ``period``, whatever the table's size.
    """
    docs = docs.drop("mix_position", "mix_share")
    n_buckets = max(1, -(-docs.count() // bucket_rows))
    keyed = docs.withColumns({
        "mix source": F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")),
        "mix bucket": F.pmod(F.xxhash64(id_column), F.lit(n_buckets))})
    group = ["mix source", "mix bucket"]
    buckets = keyed.groupBy(group).agg(F.count("*").alias("rows"))
    buckets = buckets.withColumn("before", F.sum("rows").over(
        Window.partitionBy("mix source").orderBy("mix bucket")) - F.col("rows"))
    sizes = buckets.groupBy("mix source").agg(F.ceil(F.sum("rows") / block_rows).alias("blocks"))
    # A bucket's rows lie in a few cycles, so it takes along only the stretches that these cross.
    crossed = ((F.col("before") < F.col("next") * F.col("share") * block_rows)
               & (F.col("before") + F.col("rows") > F.col("first") * F.col("share") * block_rows))
    stretches = (buckets.join(_timetable(sizes, shares, period), "mix source").where(crossed)
                 .groupBy(*group, "before", "share")
                 .agg(F.sort_array(F.collect_list(F.struct("first", "start", "period", "slots"))).alias("stretches"))
                 .select(*group, F.struct("before", "share", "stretches").alias("mix plan")))

    number = F.row_number().over(Window.partitionBy(group).orderBy(
        F.xxhash64(id_column, F.lit(1)), id_column, F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)))) - 1
    plan, at = F.col("mix plan"), F.col("mix stretch")
    nth = plan["before"] + F.col("mix number")
    block = F.floor(nth / block_rows)
    cycle = F.floor(block / plan["share"])
    position = ((at["start"] + (cycle - at["first"]) * at["period"]
                 + F.get(at["slots"], (block % plan["share"]).cast("int"))) * block_rows + nth % block_rows)
    return (keyed.withColumn("mix number", number).join(stretches, group)
            .withColumn("mix stretch", F.element_at(F.filter(plan["stretches"], lambda s: s["first"] <= cycle), -1))
            .select(*(F.col(f"`{c}`") for c in docs.columns), position.cast("bigint").alias("mix_position"),
                    plan["share"].alias("mix_share")))


def mixed(docs: DataFrame, *, files: int | None = None, **options) -> DataFrame:
    """The documents in mixture order, with their own columns: partition k holds the k-th stretch of it."""
    placed = mix_positions(docs, **options)
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = docs.count() + options.get("block_rows", 1) * 10_000
    part = F.floor(F.col("mix_position") * files / length)
    return (placed.repartitionById(files, part.cast("int")).sortWithinPartitions("mix_position")
            .drop("mix_position", "mix_share"))


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of a table read from files that Spark wrote, in the order of writing: partition k holds those of partition k then.

    Spark reads files by falling size, several or a part of one at a time, so
    an order such as that of :func:`mixed` is lost unless it is restored.
    """
    numbers = [re.match(r"part-(\d+)", path.rsplit("/", 1)[-1]) for path in docs.inputFiles()]
    name = F.col("_metadata.file_name")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    placed = docs.select(*columns, F.regexp_extract(name, r"^part-(\d+)", 1).cast("int").alias("written part"),
                         F.struct(F.length(name), name, F.col("_metadata.row_index")).alias("written place"))
    return (placed.repartitionById(1 + max((int(n[1]) for n in numbers), default=0), "written part")
            .sortWithinPartitions("written place").select(*columns))
