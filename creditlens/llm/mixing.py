"""Mix document sources to target weights with a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import WORD, running_total, word_count
from creditlens.session import saved

GOLDEN = 0.6180339887498949  # fractional part of the golden ratio
SEED = 7


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has one row per document (source, size).  Sources in code-point order, null last,
    weigh ``weights`` in turn and share as many words as all documents hold.  No source gives
    more than ``max_repeats`` times its size; what it can't give is shared by weight among the
    others.  That is the level L at which the sum of min(limit, weight * L) is the whole: with
    sources in order of limit / weight, those before the first that isn't filled give their limit.
    The windows here run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))) + 1).cast("int"))
    x = (per_source.withColumn("weight", turn.cast("double"))
         .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
         .withColumn("fill", F.col("limit") / F.col("weight")))
    order = Window.orderBy("fill", F.col("source").isNull(), "source")
    every = Window.partitionBy(F.lit(0))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / \
        F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    x = x.withColumn("level", level)
    reached = F.max(F.when(F.col("fill") >= F.col("level"), F.col("level"))).over(every)
    return (x.withColumn("target", F.least("limit", F.col("weight") * F.coalesce(reached, F.lit(0.0))))
            .select("source", "source_size", "target"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The order in which sources give blocks: (slot, src, block), blocks numbered per source from 0.

    Slot i has the point frac(i * golden ratio); the source whose stretch of the cumulative
    targets holds the point gives its next block.  These points are spread so evenly that every
    run of slots is close to the target mix.  A few slots more than needed are made; ``mix`` leaves
    out what lies beyond a source's target.  Blocks that a source still lacks, as a very small
    one may, follow in slots of their own at the end.
    """
    spark = targets.sparkSession
    total, sources = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count(F.lit(1))).first()
    slots = int(total / block_words * 1.02) + 64 if total else 0
    total, cells = F.lit(float(max(total, 1))), 4 * sources
    upto = F.sum("target").over(Window.orderBy("src"))
    stretches = (targets.where("target > 0").select("src", (upto / total).alias("upto"), ((upto - F.col("target")) / total).alias("start"))
                 .withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") * cells), F.floor(F.col("upto") * cells)))))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN))
              .withColumn("cell", F.floor(F.col("point") * cells)))
    given = (points.join(stretches, "cell").where("point >= start AND point < upto")
             .select("slot", "src", F.lit(1).alias("one"), F.floor(F.col("slot") / 65536).alias("run")))
    ranked = running_total(given, ["src"], "run", ["slot"], "one", "block").select("slot", "src", "block")
    lacking = (targets.join(given.groupBy("src").agg(F.count(F.lit(1)).alias("have")), "src", "left")
               .select("src", F.coalesce("have", F.lit(0)).alias("have"), F.ceil(F.floor("target") / block_words).alias("need")).where("need > have"))
    earlier = Window.orderBy("src").rowsBetween(Window.unboundedPreceding, -1)
    added = (lacking.withColumn("at", slots + F.coalesce(F.sum(F.col("need") - F.col("have")).over(earlier), F.lit(0)) - F.col("have"))
             .withColumn("block", F.explode(F.sequence("have", F.col("need") - 1))))
    return ranked.union(added.select(F.col("at") + F.col("block"), "src", "block"))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3, block_words: int = 128, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents it draws on.

    Returns ``(taken, sized)``.  ``sized`` has one row per input row: row_key, doc_id, source,
    size, source_size, target.  ``taken`` has a row for each stretch of a document in the mix:
    slot (its place in the mix), row_key, pass (0 for the first use of the text), from_word, words.

    The documents of a source stand in a shuffled but fixed order on a line of words, which
    repeats up to ``max_repeats`` times and is cut into blocks of ``block_words``.  Each slot of
    the schedule takes the next block of its source, until the source has given its target.

    Documents without words, null texts included, are in ``sized`` only.  A null source is a
    source of its own.  Repeated rows each count.  Rows that agree in doc_id, source and text
    share a row_key.  An empty table gives empty results.
    """
    keyed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("row_key"))
    keyed = saved(keyed, "mix-sizes")
    targets = saved(source_targets(keyed, weights, max_repeats).withColumn(
        "src", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))), "mix-targets")
    sized = keyed.join(targets, keyed["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    rows = sized.where("size > 0").withColumn("slice", F.shiftright(F.xxhash64(F.lit(seed), "row_key"), 48))
    rows = rows.withColumn("place", F.xxhash64(F.lit(seed), "row_key"))
    line = running_total(rows, ["src"], "slice", ["place", "row_key"], "size", "start")
    passes = (line.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
              .withColumn("end", F.least(F.col("start") + F.col("size"), F.floor("target")))
              .where("end > start"))
    pieces = (passes.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))))
              .withColumn("first", F.greatest(F.col("start"), F.col("block") * block_words))
              .withColumn("words", F.least(F.col("end"), (F.col("block") + 1) * block_words) - F.col("first"))
              .select("src", "block", "row_key", "doc_id", "pass", (F.col("first") - F.col("start")).alias("from_word"), "words"))
    taken = schedule(targets, block_words).join(pieces, ["src", "block"])
    return taken.select("slot", "row_key", "doc_id", "pass", "from_word", "words"), sized


def mixed_words(docs: DataFrame, **options) -> DataFrame:
    """Per row of ``docs``, how many of its words the mix takes: doc_id, size, source_size, target, taken, source, slot.

    Takes the options of ``mix``.  Copies of a row share the words taken from them equally.  slot is
    the document's first place in the mix, null where the mix takes nothing.
    """
    taken, sized = mix(docs, **options)
    words = taken.groupBy("row_key").agg(F.sum("words").alias("_words"), F.min("slot").alias("slot"))
    copies = sized.groupBy("row_key").agg(F.count(F.lit(1)).alias("_copies"))
    share = F.coalesce(F.floor(F.col("_words") / F.col("_copies")), F.lit(0))
    return (sized.join(copies.join(words, "row_key", "left"), "row_key")
            .select("doc_id", "size", "source_size", "target", share.alias("taken"), "source", "slot"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix uses them: one row for each use, with the columns of ``docs``, in the order of the schedule.

    So any stretch of the result has the sources close to their target shares.  Takes the options of ``mix``.  Documents past their source's target are left out.  The one
    document of a source that the target cuts keeps only the words taken, one space apart.
    """
    taken, sized = mix(docs, **options)
    copies = sized.where("size > 0").groupBy("row_key", "size").agg(F.count(F.lit(1)).alias("_copies"))
    uses = (taken.groupBy("row_key", "pass").agg(F.sum("words").alias("_words"), F.min("slot").alias("_slot")).join(copies, "row_key")
            .select("_slot", F.col("row_key").alias("_key"), F.ceil(F.col("_words") / F.col("_copies")).cast("int").alias("_words"), "size"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("_uses._words")), " ")
    text = F.when(F.col("_uses._words") < F.col("_uses.size"), cut).otherwise(F.col("text"))
    key = F.xxhash64(F.lit(options.get("seed", SEED)), "doc_id", "text")
    joined = docs.join(uses.select(F.struct("_slot", "_key", "_words", "size").alias("_uses")), key == F.col("_uses._key"))
    return joined.withColumn("text", text).orderBy("_uses._slot", "_uses._key").select(*docs.columns)
