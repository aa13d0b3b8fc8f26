"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order and may queue them up to
`max_repeats` times.  A queued document finishes at the virtual time

    (tokens of its source queued up to and including it) / (target of its source)

so a source with twice the target moves twice as fast.  The mix takes documents
in order of finish time until the total budget is used up.  Time 1 is where each
source has reached its target, so every source ends within about one document of it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import WORD, running_total, shuffle_width, stored, table

MAX_REPEATS = 3
#: Rows of the table of taken documents that may be sent whole to every executor.
BROADCAST_ROWS = 1_000_000


def cycling_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by the source's place in name order."""
    return (rank - 1) % 3 + 1


def source_targets(sizes: DataFrame, weight=cycling_weight, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size and target, from (source, size) rows.

    The total size is shared by weight.  No target exceeds `max_repeats` times its
    source's size; what a source cannot use goes to the others by weight, until no
    target is above its limit.  Sources rank by code point, null last.  The table
    has one row per source, so ordering it as a whole is cheap.
    """
    sources = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    ranked = sources.withColumns({
        "_weight": weight(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).cast("double"),
        "_limit": (F.col("source_size") * max_repeats).cast("double")})
    # Sources reach their limits in order of limit / weight; the common level is what
    # remains for the others, per unit of weight, at the first one that stays below its limit.
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = ranked.withColumns({"_level": level, "_place": F.row_number().over(order)})
    fits = F.col("_level") * F.col("_weight") <= F.col("_limit")
    return (levels.withColumn("_common", F.min_by("_level", F.when(fits, F.col("_place"))).over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("_common") * F.col("_weight"), "_limit"), "_limit").alias("target")))


def time_slot(finish: Column, per_unit: int) -> Column:
    """A number for each stretch of virtual time, rising with it.

    Slots are equally long up to time 1 and grow in proportion to the time after that,
    so that a source far ahead of its target still spreads over many of them.
    """
    return F.floor(F.when(finish < 1, finish * per_unit).otherwise(per_unit + F.log(finish) * per_unit))


def mix_sources(sizes: DataFrame, weight=cycling_weight, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """Add source_size, target and `copies`, how often the mix takes each row.

    `sizes` needs doc_id, source and a non-negative integer size; other columns are
    kept, but for those with the names of the added ones.  Null ids and sources are ordinary values.  Rows that repeat an id are
    documents of their own.  Rows of size 0 are taken as often as their place in
    the queue allows and use no budget.  The shuffled order depends on ids and the
    seed alone, so reruns agree.  An empty table gives an empty table.
    """
    spark, sizes = sizes.sparkSession, sizes.drop("source_size", "target", "copies")
    n = shuffle_width(spark) * 16
    rows = sizes.withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id"))
    queued = running_total(rows, ["source"], F.shiftrightunsigned("_turn", 40) % n, [F.shiftrightunsigned("_turn", 40), F.col("_turn"), F.col("doc_id"), F.col("size")],
                           F.col("size"), "_before")
    targets = source_targets(sizes, weight, max_repeats)
    queued = stored(
        queued.join(F.broadcast(targets.withColumnsRenamed({"source": "_source"})), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source"), "mix-queue")

    def place(repeat: Column) -> Column:
        # A source without any words has no target.
        finish = F.try_divide(repeat * F.col("source_size") + F.col("_before") + F.col("size"), F.col("target"))
        return F.struct(F.coalesce(finish, F.lit(0.0)).alias("finish"), F.col("_turn").alias("turn"), F.col("doc_id").alias("id"))

    entries = (queued.select("size", "target", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), place)).alias("place"))
               .where(F.col("size") > 0).withColumn("slot", time_slot(F.col("place.finish"), n)))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    # One row per slot, so these are cheap to order as a whole.  Only the entries of the slot where the budget ends are put in order.
    slots = entries.groupBy("slot").agg(F.sum("size").alias("sum")).withColumn("used", F.sum("sum").over(Window.orderBy("slot")))
    full = slots.where(F.col("used") > budget).agg(F.min_by(F.struct("slot", (F.col("used") - F.col("sum")).alias("start")), "slot").alias("full")).first()["full"]
    if full is None:
        return queued.withColumn("copies", F.lit(max_repeats)).drop("_turn", "_before")
    used = full["start"] + F.sum("size").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = entries.where(F.col("slot") == full["slot"]).withColumn("used", used).where(F.col("used") > budget).agg(F.min("place").alias("place"))
    # One row: the first place in the common order that no longer fits the budget.
    cut = last.first()["place"]
    stop = F.struct(F.lit(cut["finish"]).alias("finish"), F.lit(cut["turn"]).alias("turn"), F.lit(cut["id"]).cast(sizes.schema["doc_id"].dataType).alias("id"))
    taken = sum((F.when(place(F.lit(i)) < stop, 1).otherwise(0) for i in range(max_repeats)), F.lit(0))
    return queued.withColumn("copies", taken.cast("int")).drop("_turn", "_before")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(docs: DataFrame, weight=cycling_weight, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """`docs` as the mix takes them: rows left out are gone, rows taken again are repeated.

    Sizes are words.  Documents without words are taken once at most.  Of rows that repeat id,
    source and text, each is taken as often as the one taken most.
    """
    key = {"_id": F.col("doc_id"), "_source": F.col("source"), "_text": F.crc32(F.col("text").cast("binary"))}
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key["_text"].alias("_text")), "mix-sizes")
    taken = stored(mix_sources(sizes, weight, max_repeats).where("copies > 0").groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "_text")
                   .agg(F.max(F.when(F.col("size") > 0, F.col("copies")).otherwise(1)).alias("_copies")), "mix")
    if taken.count() <= BROADCAST_ROWS:
        taken = F.broadcast(taken)
    # The row travels as one value, so its columns may have any names.
    rows = docs.select(F.struct("*").alias("_doc"), *(value.alias(f"{name}_") for name, value in key.items()))
    same = [F.col(f"{name}_").eqNullSafe(taken[name]) for name in key]
    return rows.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_doc.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    sizes = stored(table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
