"""Mixing of sources to target weights: how often each document is repeated or left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.frames import hinted, stored
from tickerflow.llm.text import spaced_words
from tickerflow.sources.tables import read_table

#: Weights of the sources in ascending order, again from the start when used up.
WEIGHTS = (1, 2, 3)
#: No source, and no document, is taken more often than this.
MOST_REPEATS = 3
SEED = 11
#: Documents whose fractions are settled together in one row, on average.
GROUP = 32


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs."""
    return F.transform(F.array(value), use)[0]


def weighted_sources(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, source_size, docs, weight) of each source, weighted by its place in code point order, null last.

    Sources are sorted in ranges; a source's place is the one in its range after
    the sizes of all ranges before, of which there are as many as tasks.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("docs"))
    placed = stored(totals.orderBy(F.asc_nulls_last("source")).withColumn("_at", F.monotonically_increasing_id()), "sources")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    ranges = dict(placed.groupBy(part.cast("int")).count().collect())
    before = [sum(n for p, n in ranges.items() if p < q) for q in range(max(ranges, default=0) + 1)]
    number = F.get(F.lit(before), part.cast("int")) + place
    return placed.withColumn("weight", F.get(F.lit([float(w) for w in weights]), (number % len(weights)).cast("int"))).drop("_at")


def with_targets(sources: DataFrame, most: int) -> DataFrame:
    """Add each source's ``target``: its share by weight of all sizes, but at most ``most`` times its own.

    What a full source cannot take is shared again by weight among the others,
    until none is above its limit.  Each pass is one aggregation over the
    sources; the level (size for each unit of weight) only rises, and so does
    the number of full sources.
    """
    limit = F.col("source_size") * most
    level, full = 0.0, -1
    while True:
        above = limit <= F.col("weight") * level
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(above, limit)).alias("spent"),
            F.sum(F.when(~above, F.col("weight"))).alias("open"),
            F.count_if(above).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (row["all"] - (row["spent"] or 0)) / row["open"]
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def _settled(units: Column, seed: int, level: int) -> Column:
    """Settle the fractions of a group one after another; the last document left keeps what remains.

    A unit is (doc, mass, part): its words, and how many of them the mix is
    expected to take.  Two units pass words from one to the other, in a random
    direction and so that no expectation changes, until one of them is taken
    whole or not at all.  The other meets the next unit.
    Returns (done, open), where ``done`` lists units with ``part`` 0 or ``mass``.
    """
    def unit(u: Column, part: Column) -> Column:
        return F.struct(u["doc"].alias("doc"), u["mass"].alias("mass"), part.alias("part"))

    def meet(state: Column, new: Column) -> Column:
        old = state["open"]
        drawn = F.pmod(F.xxhash64(F.lit(seed + level), old["doc"], new["doc"]), F.lit(1 << 52)) / float(1 << 52)

        def move(x: Column) -> Column:
            # up: words that old can gain from new; down: words that it can give to new
            up, down = F.least(x["old_room"], new["part"]), F.least(old["part"], x["new_room"])
            gains = drawn * (up + down) < down
            old_done = F.when(gains, x["old_room"] <= new["part"]).otherwise(old["part"] <= x["new_room"])
            moved = F.when(gains, up).otherwise(-down)
            after = F.struct(gains.alias("gains"), old_done.alias("old_done"), moved.alias("moved"))

            def result(y: Column) -> Column:
                old_whole = F.when(y["gains"], old["mass"]).otherwise(0.0)
                new_whole = F.when(y["gains"], F.lit(0.0)).otherwise(new["mass"])
                done = F.when(y["old_done"], unit(old, old_whole)).otherwise(unit(new, new_whole))
                left = F.when(y["old_done"], unit(new, new["part"] - y["moved"])).otherwise(unit(old, old["part"] + y["moved"]))
                return F.struct(F.concat(state["done"], F.array(done)).alias("done"), left.alias("open"))

            return _let(after, result)

        rooms = F.struct((old["mass"] - old["part"]).alias("old_room"), (new["mass"] - new["part"]).alias("new_room"))
        return _let(rooms, move)

    start = F.struct(F.slice(units, 1, 0).alias("done"), units[0].alias("open"))
    return F.aggregate(F.slice(units, 2, F.size(units)), start, meet)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """Decide how many words of each document a mix of the sources takes, repeats counted.

    A source's target is its share of all words by ``weights``, at most ``most``
    times what it has.  Its documents are all taken equally often, rounded down,
    and the remaining fraction is settled by chance so that the words taken stay
    the same: groups of documents settle among themselves, and the one left of
    each group goes on to the next, smaller level, until one is left in each
    source.  That one is taken in part, so a source meets its target to the
    word.  Hashes decide, so reruns agree.

    Returns (doc_id, source, size, source_size, target, taken), one row for each
    row of ``docs`` (doc_id, source, text).  A null text has size 0; null is a
    source of its own.  Rows with equal doc_id, source and size are taken alike.
    """
    size = F.size(spaced_words(F.col("text"))).cast("long")
    sizes = docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"))
    sizes = stored(sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
    sources = hinted(stored(with_targets(weighted_sources(sizes, weights), most), "source-targets"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    mass = (F.col("size") * F.col("rows")).cast("double")
    doc = F.struct("doc_id", "size", "rows", "source_size", "target", F.floor(rate).alias("copies"))
    level, done = 0, []
    units = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        sizes["source"],
        F.ceil(F.col("docs") / GROUP).alias("groups"),
        F.struct(doc.alias("doc"), mass.alias("mass"), (mass * (rate - F.floor(rate))).alias("part")).alias("unit"),
    )
    groups = sources.agg(F.max(F.ceil(F.col("docs") / GROUP))).first()[0] or 0
    while groups:
        group = F.pmod(F.xxhash64(F.lit(seed + level), "unit.doc"), F.col("groups"))
        met = units.groupBy("source", "groups", group.alias("group")).agg(F.array_sort(F.collect_list("unit")).alias("units"))
        met = stored(met.select("source", "groups", _settled(F.col("units"), seed, level).alias("met")), f"mix-{level}")
        done.append(met.select("source", F.explode("met.done").alias("unit")))
        last = F.col("groups") == 1
        done.append(met.where(last).select("source", F.col("met.open").alias("unit")))
        units = met.where(~last).select("source", F.ceil(F.col("groups") / GROUP).alias("groups"), F.col("met.open").alias("unit"))
        groups, level = (0 if groups == 1 else -(-groups // GROUP)), level + 1
    settled = units.select("source", "unit")
    for part in done:
        settled = settled.unionByName(part)
    extra = F.least(F.round(F.col("unit.part") / F.col("unit.doc.rows")).cast("long"), F.col("unit.doc.size"))
    each = settled.select("source", "unit", F.explode(F.sequence(F.lit(1), F.col("unit.doc.rows"))).alias("_row"))
    return each.select(
        "unit.doc.doc_id",
        "source",
        "unit.doc.size",
        "unit.doc.source_size",
        "unit.doc.target",
        (F.col("unit.doc.copies") * F.col("unit.doc.size") + extra).alias("taken"),
    )


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, with its source's size and target."""
    return mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
