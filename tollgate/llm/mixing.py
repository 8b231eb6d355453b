"""Mixing sources to target weights by dependent rounding.

Every source is to give a share of all words. That is a fractional number of
copies per document; the fraction is rounded to a whole copy or none by moving
mass between two documents of the source at a time, until one of them is whole.
A move keeps the words that the two give together. What stays fractional in a
block of documents goes on to the next level, up to one document per source, so
a source's words miss its target by less than that document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.llm.stored import stored
from tollgate.llm.text_columns import WORD, whole

WEIGHTS = (5.0, 2.0, 1.0)
#: A source gives at most this many times its own words.
MOST_COPIES = 3.0
#: Documents rounded together in one row, on average.
BLOCK = 256

#: Documents are settled from the largest down, in random order within a power of
#: two of size. The one being settled, ``a``, goes up to a copy or down to none as
#: its own random ``draw`` says; the words come from or go to the next, ``b``,
#: until one of the two is whole. So what is left at the end is a small document.
_PAIR = """
named_struct(
  'a', a, 'b', b, 'up', a.draw < a.chance,
  'wanted', if(a.draw < a.chance, 1 - a.chance, a.chance) * a.size,
  'there', if(a.draw < a.chance, b.chance, 1 - b.chance) * b.size)
"""
_MOVED = """
if(m.wanted <= m.there,
  named_struct('whole', named_struct('id', m.a.id, 'copy', int(m.up)),
    'rest', named_struct('class', m.b.class, 'draw', m.b.draw, 'id', m.b.id, 'size', m.b.size,
                         'chance', m.b.chance - if(m.up, 1, -1) * m.wanted / m.b.size)),
  named_struct('whole', named_struct('id', m.b.id, 'copy', int(NOT m.up)),
    'rest', named_struct('class', m.a.class, 'draw', m.a.draw, 'id', m.a.id, 'size', m.a.size,
                         'chance', m.a.chance + if(m.up, 1, -1) * m.there / m.a.size)))
"""
_ROUND = f"""
aggregate(
  slice(items, 2, size(items)),
  named_struct('done', cast(array() AS array<struct<id: string, copy: int>>), 'rest', items[0]),
  (s, b) -> transform(array(s.rest), a ->
    transform(array({_PAIR}), m ->
      transform(array({_MOVED}), r -> named_struct('done', array_append(s.done, r.whole), 'rest', r.rest))[0])[0])[0])
"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from rows of source and size.

    Sources in code-point order, null last, take the weights in turn and share
    all words by them. A source whose share exceeds ``most`` times its words gets
    that much, and the others share the excess by weight. Sources are few beside
    documents: one task ranks them.
    """
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    ranked = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))
    # Sources reach their limits in the order of limit per weight; a source is
    # held at its limit if the words left for it and those after would exceed it.
    limit = most * F.col("source_size")
    order = [limit / F.col("weight"), F.col("source").isNull(), F.col("source")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    ranked = ranked.withColumn(
        "per_weight",
        (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / F.sum("weight").over(onward),
    ).withColumn("held", F.col("per_weight") * F.col("weight") > limit)
    free = F.min(F.when(~F.col("held"), F.struct(*(o.alias(f"o{k}") for k, o in enumerate(order)), F.col("per_weight").alias("level"))))
    level = free.over(Window.partitionBy())["level"]
    return stored(
        ranked.select("source", "source_size", F.when(F.col("held"), limit).otherwise(level * F.col("weight")).alias("target")),
        "targets",
    )


def round_copies(items: DataFrame, seed: int = 0) -> DataFrame:
    """(id, copy) with copy 0 or 1 from rows of a distinct string id, group, size
    and chance, so that each group's sum of size * copy is near its sum of
    size * chance. Equal input gives equal output."""
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    level = items.where("size > 0 AND chance > 0").select(
        "group", F.struct((-F.floor(F.log2("size"))).alias("class"), draw.alias("draw"), "id", "size", "chance").alias("item")
    )
    counts = level.groupBy(F.col("group").alias("of")).agg(F.ceil(F.count("item") / BLOCK).cast("long").alias("blocks"))
    counts = stored(counts, "blocks")
    level = level.join(counts, F.col("group").eqNullSafe(F.col("of"))).select(
        "group", "item", F.pmod(F.xxhash64("item.id", F.lit(seed + 1)), F.col("blocks")).alias("block")
    )
    left = counts.agg(F.max("blocks")).first()[0] or 0
    decided = None
    while left:
        blocks = level.groupBy("group", "block").agg(F.sort_array(F.collect_list("item")).alias("items"))
        walked = stored(blocks.select("group", "block", F.expr(_ROUND).alias("walked")), "rounded")
        done = walked.select(F.explode("walked.done").alias("x")).select("x.id", "x.copy")
        decided = done if decided is None else decided.union(done)
        level = walked.select("group", F.floor(F.col("block") / BLOCK).alias("block"), F.col("walked.rest").alias("item"))
        left = 0 if left == 1 else -(-left // BLOCK)
    if decided is None:
        return items.select("id", F.lit(0).alias("copy"))
    last = level.select("item.id", (F.col("item.chance") >= 0.5).cast("int").alias("copy"))
    none = items.where("NOT (size > 0 AND chance > 0)").select("id", F.lit(0).alias("copy"))
    return decided.union(last).union(none)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """One row per group of identical documents: doc_id, source, print (hash of
    the text), rows, size, source_size, target and copies, which each of the rows
    gets.

    ``docs`` has doc_id, source and text. Size is the number of words; null texts
    have none, and documents without words get no copy beyond their source's
    whole ones.
    """
    size = F.regexp_count(whole("text"), F.lit(WORD)).cast("long").alias("size")
    items = docs.select("doc_id", "source", F.xxhash64("text").alias("print"), size)
    items = stored(items.groupBy("doc_id", "source", "print", "size").agg(F.count(F.lit(1)).alias("rows")), "sizes")
    targets = source_targets(items.select("source", (F.col("size") * F.col("rows")).alias("size")), weights)
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    items = items.join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    )
    items = items.withColumn(
        "id", F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "print", F.xxhash64("source"))
    )
    chances = items.select(
        "id", F.col("source").alias("group"), (F.col("size") * F.col("rows")).cast("double").alias("size"),
        (F.col("ratio") - F.floor("ratio")).alias("chance"),
    )
    return (
        items.join(round_copies(chances, seed), "id")
        .withColumn("copies", F.floor("ratio") + F.col("copy")).drop("id", "ratio", "copy")
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The documents of the mix with their own columns, each as often as it is taken."""
    taken = mix_sources(docs, weights, seed).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("print").alias("_print"), F.col("copies").alias("_copies")
    )
    own = [F.col(f"row.`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    same = (
        F.col("row.doc_id").eqNullSafe(F.col("_id")) & F.col("row.source").eqNullSafe(F.col("_source"))
        & (F.xxhash64("row.text") == F.col("_print"))
    )
    return rows.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*own)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    mix = mix.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
