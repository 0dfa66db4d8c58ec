"""Mix sources to target weights by Pareto order sampling.

Each source has a target number of words. Every document first gets the whole
copies that the target grants for certain (target // source size). What is then
left of the target is filled with single further copies of some documents, an
unequal-probability sample: longer documents have larger inclusion odds. Pareto
order sampling draws it by one ranking: each document's random odds u / (1 - u),
divided by its inclusion odds, and the smallest come first. The sample's size
is fixed in words, so the ranking is cut where the words taken come nearest to
what was left of the target.

No source is gathered in one place to rank it. Documents are summed into about
a million cells of the ranking; the cell that holds the cut is found from these
sums, and only its documents are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.textscan import word_counts
from pitwall.storage import materialize

#: The ranking has CELLS * CELLS cells for each source.
CELLS = 1024


def n_words(text: Column) -> Column:
    """Words of a text: runs of characters that are not white space; NULL has none."""
    return F.arrow_udf(word_counts, "long")(text)


def source_key(source: Column) -> Column:
    """A join key for a source that is never NULL; NULL is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target``, in words, to rows with source and source_size.

    The sources, ordered by code point with NULL last, weigh ``weights`` in
    turn and share ``share`` times the words of all. No target exceeds ``most``
    times its source's words; what a source cannot take goes to the others by
    weight. Sources reach that limit in order of limit over weight, so running
    sums in this order tell which do. These are one row per source, not per
    document, so one task can order them.
    """
    everything = Window.partitionBy()
    name = F.col("source").asc_nulls_last()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(Window.orderBy(name)) - 1) % len(weights)
    ranked = (
        sources.withColumn("weight", F.element_at(cycle, (turn + 1).cast("int")))
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", F.col("limit") / F.col("weight"))
    )
    before = Window.orderBy("level", name).rowsBetween(Window.unboundedPreceding, -1)
    words_left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    fair = ranked.withColumn("fair", words_left / weight_left)
    # The first source below its limit fixes the words per weight of all after it.
    first = F.min(F.when(F.col("fair") < F.col("level"), F.struct("level", "fair"))).over(everything)
    target = F.least("limit", F.coalesce(first["fair"] * F.col("weight"), "limit"))
    return fair.withColumn("target", target).drop("weight", "limit", "level", "fair")


def _crossing(cells: DataFrame, by: list[str], unit: str) -> DataFrame:
    """Where the running sum of ``words`` over ``unit`` reaches ``budget``, and what is left of it there."""
    sums = cells.groupBy(*by, "budget", unit).agg(F.sum("words").alias("words"))
    sums = sums.withColumn("upto", F.sum("words").over(Window.partitionBy(*by).orderBy(unit)))
    row = F.struct(unit, (F.col("budget") - F.col("upto") + F.col("words")).alias("left"))
    hit = F.coalesce(F.min(F.when(F.col("upto") >= F.col("budget"), row)), F.max(row))
    return sums.groupBy(*by).agg(hit.alias("hit")).select(*by, f"hit.{unit}", F.col("hit.left").alias("budget"))


def cut_ranking(ranked: DataFrame) -> DataFrame:
    """Per key, where a ranking is to be cut so that the sizes taken come nearest to a budget.

    ``ranked`` has key, budget (one value per key), size, doc_id and order,
    from 0 to 1. Returns key, ``below`` and ``last``: a row is taken if its
    order is less than ``below``, or (order, doc_id) is at most ``last``.
    """
    cell = F.least(F.floor(F.col("order") * CELLS * CELLS), F.lit(CELLS * CELLS - 1))
    ranked = ranked.withColumn("cell", cell)
    cells = ranked.groupBy("key", "budget", "cell").agg(F.sum("size").alias("words"))
    cells = cells.withColumn("block", F.floor(F.col("cell") / CELLS))
    block = _crossing(cells, ["key"], "block")
    cut = _crossing(cells.drop("budget").join(block, ["key", "block"]), ["key"], "cell")
    inside = ranked.drop("budget").join(cut, ["key", "cell"])
    upto = F.sum("size").over(Window.partitionBy("key").orderBy("order", "doc_id"))
    near = inside.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("budget"))
    last = near.groupBy("key").agg(F.max(F.struct("order", "doc_id")).alias("last"))
    return cut.select("key", (F.col("cell") / float(CELLS * CELLS)).alias("below")).join(last, "key", "left")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with columns size, source_size, target, copies and taken added.

    ``copies`` says how often the mix holds the document; ``taken`` is
    ``copies * size``. Columns of ``docs`` by these names are replaced. Needs
    doc_id, text and source; NULL is a source of its own. A document without
    words gets only the certain copies. Rows equal in id and text share one
    random number and so one fate. The same input and seed give the same mix.
    An empty table gives an empty table.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    size = n_words(F.col("text"))
    sized = docs.select("source", source_key(F.col("source")).alias("key"), "doc_id", size.alias("size"), u.alias("u"))
    sized = materialize(spark, sized, "mix_sizes")
    sources = sized.groupBy("source", "key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(sources, weights, share, most).drop("source")
    plan = plan.withColumn("certain", F.floor(ratio + 1e-12)).withColumn("chance", F.greatest(ratio - F.col("certain"), F.lit(0.0)))
    plan = materialize(spark, plan, "mix_plan")

    base_odds = F.col("chance") / (1 - F.col("chance"))
    inclusion_odds = base_odds * F.col("size") * F.col("n") / F.col("source_size")
    ranking = F.col("u") / (1 - F.col("u")) / inclusion_odds
    order = F.when((F.col("size") > 0) & (F.col("chance") > 0), ranking / (1 + ranking))
    budget = F.col("target") - F.col("certain") * F.col("source_size")
    ranked = sized.join(plan, "key").select("key", "size", "doc_id", order.alias("order"), budget.alias("budget"))
    cut = materialize(spark, plan.join(cut_ranking(ranked.where("order is not null")), "key", "left"), "mix_cut")

    mixed = docs.select(F.struct("*").alias("row"), "doc_id", source_key(F.col("source")).alias("key"), size.alias("size"), u.alias("u"))
    extra = (order < F.col("below")) | (F.struct(order.alias("order"), "doc_id") <= F.col("last"))
    copies = F.col("certain") + F.coalesce(extra, F.lit(False)).cast("long")
    return mixed.join(cut, "key").select(
        "row.*", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` grants it."""
    mixed = mix_sources(docs, **settings).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
