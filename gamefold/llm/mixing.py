"""Mix sources to target weights by entropy balancing.

Each source is to give a set number of words.  The document rates that change the
corpus least (in relative entropy, with at most ``CAP`` copies of a document) and
meet that constraint are exponential tilts of the document's size; the tilt of each
source is the root of the gradient of a convex dual, found by Newton steps that
are one aggregation each.  Rates are then rounded to whole copies so that every
source's words come out next to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamefold.llm.scratch import Scratch
from gamefold.sources.tables import read_table

WEIGHTS = (5, 2, 1)
CAP = 3
STEPS = 60
TOLERANCE = 1e-7
SLOTS = 4096
SPREAD = 1e9
COLUMNS = ("row", "doc_id", "source", "size", "source_size", "target", "rate", "copies")


def word_count(text: Column) -> Column:
    """Words of a text, split at the space and the characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``: words each source is to give.

    Sources in code-point order (null last) weigh 5, 2, 1, repeating, and share the
    words of the whole corpus.  A target stops at ``CAP`` times its source's size; what
    it leaves is shared by weight among the others.  Sources fill up in the order of
    size by weight, so running sums over that order give the final share in one pass.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), place + 1))
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    most = CAP * F.col("source_size")
    # The words a unit of weight gets if all sources before this one are full.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    leveled = weighed.withColumns({"level": level, "place": F.row_number().over(by_fill)})
    open_ = most > F.col("level") * F.col("weight")
    first_open = F.min(F.when(open_, F.struct("place", "level"))).over(everything)
    shared = F.when(F.col("place") >= first_open["place"], first_open["level"] * F.col("weight"))
    return leveled.select("source", "source_size", F.coalesce(shared, most.cast("double")).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    """Copies of a document: 1 without tilt, between 0 and ``CAP`` with any."""
    return CAP / (1 + (CAP - 1) * F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), tilt * size))))


def solve_tilts(scratch: Scratch, sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` of each source, by Newton steps kept inside a bracket.

    Documents of one source and size have one rate, so the steps run over counts of
    sizes.  A source whose target is its ceiling needs no tilt: all its documents
    get ``CAP`` copies.
    """
    counts = scratch.keep(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    state = scratch.keep(
        targets.withColumns({"tilt": F.lit(0.0), "low": F.lit(-SPREAD), "high": F.lit(SPREAD), "off": F.lit(1.0)})
    )
    for _ in range(STEPS):
        open_ = state.where(f"off > {TOLERANCE} and target > 0 and target < {CAP} * source_size")
        rows = counts.withColumnRenamed("source", "of").join(open_, F.col("of").eqNullSafe(F.col("source")))
        rate = _rate(F.col("tilt"), F.col("size"))
        given = F.col("n") * F.col("size") * rate
        sums = rows.groupBy("of").agg(F.sum(given).alias("given"), F.sum(given * F.col("size") * (1 - rate / CAP)).alias("slope"))
        joined = state.join(sums, F.col("of").eqNullSafe(F.col("source")), "left")
        over = F.col("given") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.log(F.col("given") / F.col("target")) * F.col("given") / F.nullif(F.col("slope"), F.lit(0.0))
        inside = F.coalesce((newton > low) & (newton < high), F.lit(False))
        step = F.when(inside, newton).otherwise((low + high) / 2)
        hit = F.col("given").isNotNull()
        following = scratch.keep(
            joined.select(
                "source",
                "source_size",
                "target",
                F.when(hit, step).otherwise(F.col("tilt")).alias("tilt"),
                F.when(hit, low).otherwise(F.col("low")).alias("low"),
                F.when(hit, high).otherwise(F.col("high")).alias("high"),
                F.when(hit, F.abs(F.col("given") / F.col("target") - 1)).otherwise(F.lit(0.0)).alias("off"),
            )
        )
        scratch.drop(state)
        state = following
        if not state.where(f"off > {TOLERANCE}").limit(1).count():
            break
    scratch.drop(counts)
    return state


def _shortfalls(rows: DataFrame) -> DataFrame:
    """``rows`` with the words that the source is ``short`` of its target."""
    given = rows.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("given")).withColumnRenamed("source", "of")
    return rows.join(given, F.col("source").eqNullSafe(F.col("of"))).withColumn("short", F.col("target") - F.col("given")).drop("of", "given")


def _fill_by_lot(rows: DataFrame, chance: Column, seed: int) -> DataFrame:
    """Give one more copy to documents drawn by ``chance``, up to their source's shortfall.

    Documents of a source come in the order of a weighted lot.  Sums over slots of
    that order find the slot in which the shortfall is used up; only that slot's
    documents are summed one by one, so no source is ever in one task as a whole.
    """
    unit = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    rows = _shortfalls(rows).withColumn("chance", chance)
    rows = rows.withColumn("lot", F.when(F.col("chance") > 0, 1 - F.pow(unit, 1 / F.greatest(F.col("chance"), F.lit(1e-12)))))
    rows = rows.withColumn("slot", F.least(F.floor(F.col("lot") * SLOTS), F.lit(SLOTS - 1)))
    so_far = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.where("slot is not null").groupBy("source", "slot").agg(F.sum("size").alias("words"))
    slots = slots.select(F.col("source").alias("of"), F.col("slot").alias("at"), "words", F.coalesce(F.sum("words").over(so_far), F.lit(0)).alias("before"))
    placed = rows.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")), "left")
    full = F.coalesce(F.col("before") + F.col("words") <= F.col("short"), F.lit(False))
    inner = Window.partitionBy("source", "slot").orderBy("lot", "doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)
    edge = placed.where("before < short and before + words > short").withColumn("up_to", F.col("before") + F.sum("size").over(inner))
    taken = edge.where("up_to <= short").select(F.col("row").alias("taken"))
    extra = (full | F.col("taken").isNotNull()).cast("bigint")
    return placed.join(taken, F.col("row") == F.col("taken"), "left").withColumn("copies", F.col("copies") + extra).select(*COLUMNS)


def _fill_last_gap(rows: DataFrame) -> DataFrame:
    """Give one more copy to each source's largest document that its shortfall still has room for."""
    room = _shortfalls(rows).where(f"copies < {CAP} and size > 0 and size <= short")
    pick = room.groupBy("source").agg(F.max(F.struct("size", "doc_id", "row")).alias("pick")).select(F.col("pick.row").alias("picked"))
    extra = F.col("picked").isNotNull().cast("bigint")
    return rows.join(pick, F.col("row") == F.col("picked"), "left").withColumn("copies", F.col("copies") + extra).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, seed: int = 7) -> DataFrame:
    """Copies of each document so that sources give their target numbers of words.

    Returns one row per input row: ``doc_id``, ``size`` (words; 0 for null texts),
    ``source_size`` and ``target`` of its source, ``taken`` (words the mix takes,
    repeats counted), ``source`` and ``copies`` (0 to ``CAP``).  Null is a source of its own.
    Documents without words are never taken.  The draw depends on ids and ``seed``
    only, so reruns agree; repeated rows count as documents of their own.
    """
    scratch = Scratch(spark, "mix")
    sizes = scratch.keep(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row"))
    )
    tilts = solve_tilts(scratch, sizes, scratch.keep(source_targets(sizes)))
    tilts = tilts.select(F.col("source").alias("of"), "source_size", "target", "tilt")
    at_top = F.col("target") >= CAP * F.col("source_size")
    rate = F.when(F.col("size") == 0, F.lit(0.0)).when(at_top, F.lit(float(CAP))).otherwise(_rate(F.col("tilt"), F.col("size")))
    rated = sizes.join(tilts, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate).withColumn("copies", F.floor("rate"))
    rows = scratch.keep(_fill_by_lot(scratch.keep(rated.select(*COLUMNS)), F.col("rate") - F.floor("rate"), seed))
    has_room = (F.col("copies") < CAP) & (F.col("size") > 0) & (F.col("size") <= F.col("short"))
    rows = scratch.keep(_fill_by_lot(rows, F.when(has_room, 1.0).otherwise(0.0), seed + 1))
    for _ in range(3):
        rows = scratch.keep(_fill_last_gap(rows))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents."""
    return mix_sources(spark, read_table(spark, folder, "documents"))
