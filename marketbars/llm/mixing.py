"""Mixing sources to target weights, to the exact word.

Every source gets a budget of words.  Its documents are put in a random order
given by a hash of their content, whole passes over the source are taken
while the budget allows, and the next pass is cut where the running sum of
words meets the rest of the budget.  Running sums are computed per source and
slice of the hash range, so a source holding most documents is spread over as
many tasks as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.session import new_work_dir

#: Slices of the hash range; each source's order is summed slice by slice.
SLICES = 1024
#: Weights of the sources in order of their names, repeating.
DEFAULT_WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = DEFAULT_WEIGHTS, share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Targets for a table of one row per source (source, source_size).

    Sources in code-point order, null last, weigh ``weights``, repeating.
    Together they get ``share`` times all words.  No target exceeds
    ``max_repeats`` times its source; what a source cannot take is shared
    among the others by weight.  Sources that reach their limit are those with
    the smallest limit for their weight, so one sorted pass finds the common
    level at which the budget is spent.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    by_limit = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(listed) - 1, F.lit(len(weights))) + 1).cast("int"))
    table = (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_level", F.col("_limit") / F.col("_weight"))
        .withColumn("_budget", F.lit(float(share)) * F.sum("source_size").over(every))
        .withColumn("_used", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_reach", (F.col("_budget") - F.col("_used")) / F.col("_open"))
        .withColumn("_place", F.row_number().over(by_limit))
        # The first source that the remaining budget does not fill sets the level, also among sources of equal level.
        .withColumn("_common", F.min(F.when(F.col("_reach") <= F.col("_level"), F.struct("_place", "_reach"))).over(every)["_reach"])
    )
    target = F.least(F.col("_limit"), F.coalesce(F.col("_common") * F.col("_weight"), F.col("_limit")))
    return table.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = DEFAULT_WEIGHTS, share: float = 1.5,
                max_repeats: float = 2.0, keep_text_hash: bool = False) -> DataFrame:
    """How many words the mix takes from each document.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target and taken.  ``taken`` adds up to the whole words of each source's
    target.  A null text has no words; null sources form one source.  Repeated
    rows are documents of their own, and rows that tie in the random order are
    alike in every column that counts.  Reruns take the same words.
    ``keep_text_hash`` adds ``_text``, a hash of the text.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id", "source", "text")
    path = new_work_dir(spark, "mix-sizes")
    (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("_order"),
                 *[F.xxhash64("text").alias("_text")] * keep_text_hash)
     .withColumn("_slice", F.shiftrightunsigned("_order", 64 - SLICES.bit_length() + 1).cast("int"))
     .write.parquet(path))
    sized = spark.read.parquet(path)

    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, max_repeats)
    offsets = (offsets.join(targets, offsets["source"].eqNullSafe(targets["source"]))
               .select(offsets["source"].alias("_source"), F.col("_slice").alias("_in"), "_offset", "source_size", "target"))

    # An unsigned order within a slice: its leading bits are the same.
    inside = (Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(offsets, placed["source"].eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_in")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - passes * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_offset") - F.col("_inside")))
    taken = (passes * F.col("size") + part).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
                         *["_text"] * keep_text_hash)


def apply_mix(docs: DataFrame, weights: tuple[int, ...] = DEFAULT_WEIGHTS, share: float = 1.5,
              max_repeats: float = 2.0) -> DataFrame:
    """The documents that ``mix_sources`` takes, each as often as it is taken.

    A document of which the last pass takes a part comes whole if the part is
    at least half of it, so no text is cut; a source then misses its target by
    less than one document.  Documents are matched by doc_id and text, and rows
    that repeat both are spread over their common number of repeats.
    """
    taken = mix_sources(docs, weights, share, max_repeats, keep_text_hash=True)
    plan = (taken.groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash"), F.col("source").alias("_source"))
            .agg(F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("_times")).filter("_times > 0"))
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
            & (F.xxhash64("text") == F.col("_hash")))
    return docs.join(plan, same).withColumn("_n", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)
