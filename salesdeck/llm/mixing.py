"""Mixing sources to target weights by entropy balancing.

Each document gets an expected number of copies, its rate. Among all rates
that give every source its target words, and as many documents in proportion,
entropy balancing picks those closest to leaving the corpus as it is. They
have the form exp(a + b * length) with two numbers for each source, which
Newton's method finds on the convex dual. As words and documents are to scale
alike, b is 0 and a source has one rate, its target by its size. The dual has a part for each source,
and a step needs only how many documents there are of each length: Spark counts
them once and then takes the steps of all sources side by side.

Rates become whole copies from the longest documents to the shortest, each
length making up for what rounding the longer ones left over, so a source ends
within about half of a short document of its target.

Defined results: null is a source of its own; a null or empty text has no
words and stays once, as it costs nothing. Reruns give the same copies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.stored import stored
from salesdeck.llm.words import word_count

# Documents of one source and length are numbered in so many parts, so that no
# group of copies is sorted in one task.
PARTS = 64
# Lengths of one source that are rounded before they join the others.
STRETCH = 500
TOLERANCE = 1e-9
MAX_STEPS = 40


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), ceiling: float = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words.

    Sources by code point, null last, weigh ``weights`` over and over and share
    the whole corpus by weight. No target exceeds ``ceiling`` times its source;
    the others share the excess. The windows run over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
               .withColumn("cap", F.col("source_size") * F.lit(float(ceiling))))
    # Sources stop at their cap in the order of cap / weight. The level is what
    # a unit of weight gets once all before a source have stopped.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, everything = (order.rowsBetween(Window.unboundedPreceding, -1),
                                order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy())
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    # The first source whose share stays under its cap sets the level of all.
    levelled = sources.select("*", level.alias("level"), F.row_number().over(order).alias("place")).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level")))
        .over(everything)["level"])
    return levelled.select("source", "source_size",
                           F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once."""
    return F.transform(F.array(value), then)[0]


def _rates(classes: Column, documents: Column, ratio: Column) -> Column:
    """``a`` and ``b`` of a source's rates exp(a + b * x), by Newton's method.

    ``classes`` has the number ``n`` of documents of each centred length ``x``;
    ``ratio`` is the share of its words and documents that the source gives.
    """
    def sums(at: Column) -> Column:
        def add(total: Column, c: Column) -> Column:
            return _with(c["n"] * F.exp(at["a"] + at["b"] * c["x"]), lambda w: F.struct(
                (total["h0"] + w).alias("h0"), (total["h1"] + w * c["x"]).alias("h1"),
                (total["h2"] + w * c["x"] * c["x"]).alias("h2")))

        return F.aggregate(classes, F.struct(*[F.lit(0.0).alias(h) for h in ("h0", "h1", "h2")]), add)

    def step(at: Column, s: Column) -> Column:
        h0, h1, h2 = s["h0"], s["h1"], s["h2"]
        off = h0 - documents * ratio  # centred lengths add up to 0, so h1 is off by itself
        det = h0 * h2 - h1 * h1
        flat = det <= F.lit(1e-12) * h0 * h0  # all documents are of one length
        return F.struct(
            (at["a"] - F.when(flat, off / h0).otherwise((h2 * off - h1 * h1) / det)).alias("a"),
            (at["b"] - F.when(flat, F.lit(0.0)).otherwise((h0 * h1 - h1 * off) / det)).alias("b"),
            ((F.abs(off) + F.abs(h1)) / h0).alias("off"))

    start = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("b"), F.lit(1.0).alias("off"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_STEPS)), start, lambda at, _: F.when(
        at["off"] < TOLERANCE, at).otherwise(_with(sums(at), lambda s: step(at, s))))


def _whole_copies(classes: Column, most: int) -> Column:
    """Copies of all documents of each length, longest first. What rounding
    leaves over, in words, passes on to the next length.

    The list grows by stretches, since Spark copies what ``aggregate`` has so far
    with each step.
    """
    whole = "array<struct<size:bigint,copies:bigint>>"
    start = F.struct(F.lit(0.0).alias("due"), F.array().cast(whole).alias("done"))

    def add(acc: Column, c: Column) -> Column:
        due = acc["due"] + c["size"] * c["n"] * c["rate"]
        copies = F.greatest(F.lit(0), F.least(F.round(due / c["size"]), c["n"] * most)).cast("bigint")
        return F.struct((due - copies * c["size"]).alias("due"), F.concat(
            acc["done"], F.array(F.struct(c["size"].alias("size"), copies.alias("copies")))).alias("done"))

    def add_stretch(acc: Column, first: Column) -> Column:
        stretch = F.aggregate(F.slice(classes, first, STRETCH), start.withField("due", acc["due"]), add)
        return _with(stretch, lambda s: F.struct(s["due"].alias("due"), F.concat(acc["done"], s["done"]).alias("done")))

    return F.aggregate(F.sequence(F.lit(1), F.size(classes), F.lit(STRETCH)), start, add_stretch, lambda acc: acc["done"])


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, source: str = "source",
                text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep``, ``size``, ``source_size``, ``target`` and ``copies`` of every
    document; no document is taken more than ``most`` times."""
    keep = list(keep)
    sizes = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                               F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size")))
    targets = stored(source_targets(sizes, weights, most)
                     .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source").withColumn(
        "tie", F.xxhash64("row")).withColumn("part", F.pmod("tie", F.lit(PARTS)))
    parts = stored(numbered.groupBy("source_no", "size", "part").agg(F.count("*").alias("n")))
    per_source = targets.where("source_size > 0").select(
        "source_no", (F.col("target") / F.col("source_size")).alias("ratio"))
    # A source has one row for each distinct length, few beside its documents.
    lengths = parts.where("size > 0").groupBy("source_no", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("source_no").agg(
        F.sum("n").alias("documents"), (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"),
        F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("classes")).join(per_source, "source_no")
    centred = sources.withColumn("classes", F.transform(
        "classes", lambda c: c.withField("x", c["size"] / F.col("mean") - 1)))
    classes = centred.select("source_no", _with(
        _rates(F.col("classes"), F.col("documents"), F.col("ratio")), lambda at: F.transform("classes", lambda c: F.struct(
            c["size"].alias("size"), c["n"].alias("n"),
            F.least(F.lit(float(most)), F.exp(at["a"] + at["b"] * c["x"])).alias("rate")))).alias("classes"))
    copies = classes.select("source_no", F.inline(_whole_copies(F.col("classes"), most)))
    # Documents of one length share its copies evenly; the first of them by a
    # fixed shuffle take the remainder, counted part by part.
    in_class = Window.partitionBy("source_no", "size")
    earlier = in_class.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = parts.join(copies, ["source_no", "size"], "left").select(
        "source_no", "size", "part",
        F.coalesce(F.floor(F.col("copies") / F.sum("n").over(in_class)), F.lit(1)).alias("each"),
        (F.coalesce(F.col("copies") % F.sum("n").over(in_class), F.lit(0))
         - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("extra"))
    place = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy("tie"))
    return (numbered.join(shares, ["source_no", "size", "part"]).withColumn("place", place)
            .select("row.*", "size", "source_size", "target",
                    (F.col("each") + (F.col("place") <= F.col("extra")).cast("int")).cast("int").alias("copies")))
