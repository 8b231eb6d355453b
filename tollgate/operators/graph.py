"""Graphs over batches linked by shared transaction ids.

Batches and ids form a bipartite graph stored as distinct (batch, id) pairs.
Both jobs here iterate over that edge list with joins and aggregations, never
building the batch-to-batch pairs of an id held by many batches:

* connected components by min-label propagation (each round: the smallest
  label per id, then per batch), until no label changes;
* greedy loading in arrival order, decided in rounds: a batch is blocked once
  an earlier neighbour has loaded, and loads once every earlier neighbour is
  blocked.

Each round's state is cached and counted in one job; every few rounds, and
at the end, it is checkpointed to the shared checkpoint folder, so the
lineage stays short and a lost executor costs a few rounds, not the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.session import Rounds, checkpoint

def shared_pairs(rows: DataFrame, by: str = "batch_id", key: str = "transaction_id") -> DataFrame:
    """Distinct (batch, id) pairs of ids held by at least two batches, with
    the id's holder count ``_k``."""
    pairs = rows.where(F.col(key).isNotNull()).select(by, key).distinct()
    k = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    return pairs.join(k, key)


def components(pairs: DataFrame, by: str = "batch_id", key: str = "transaction_id") -> DataFrame:
    """Connected component label (smallest batch id) of every batch that
    shares an id, by min-label propagation."""
    labels = checkpoint(pairs.select(by).distinct().withColumn("label", F.col(by)))
    e = checkpoint(pairs.select(by, key))
    rounds = Rounds()
    while True:
        per_key = e.join(labels, by).groupBy(key).agg(F.min("label").alias("_kl"))
        new = rounds.keep(
            e.join(per_key, key).groupBy(by).agg(F.min("_kl").alias("_nl"))
            .join(labels, by)
            .select(by, F.least("label", "_nl").alias("label"), (F.col("_nl") < F.col("label")).alias("_chg"))
        )
        changed = new.where("_chg").count()
        rounds.settle(new)
        labels = new.drop("_chg")
        if changed == 0:
            break
    # The result outlives the loop: end its lineage in the shared folder.
    labels = checkpoint(labels)
    rounds.close()
    return labels


def numbered(df: DataFrame, order: list[str], into: str) -> DataFrame:
    """``df`` with its rows numbered from 1 in ``order``. Sorted partitions are
    numbered by themselves and offset by the sizes of those before them."""
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = checkpoint(rows.withColumn("_id", F.monotonically_increasing_id()))
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return (
        rows.withColumn("_part", part).join(offsets, "_part")
        .withColumn(into, F.col("_before") + place + 1).drop("_part", "_before", "_id")
    )


def neighbour_counts(pairs: DataFrame, by: str = "batch_id", key: str = "transaction_id") -> DataFrame:
    """Number of distinct other batches each batch shares an id with.

    Ids with the same holders count once. The holders of each are a bitmap over
    numbered batches; a batch's neighbours are the bits of its ids' bitmaps
    together. No id is expanded into pairs of its holders.
    """
    held = checkpoint(pairs.select(by, key).join(numbered(pairs.select(by).distinct(), [by], "_no"), by))
    same = held.groupBy(key).agg(
        F.count("_no").alias("_n"), F.bit_xor(F.xxhash64("_no")).alias("_x"), F.bit_xor(F.xxhash64("_no", F.lit(1))).alias("_y")
    )
    one = same.groupBy("_n", "_x", "_y").agg(F.min(key).alias(key)).select(key)
    held = held.join(one, key)
    maps = held.groupBy(key, F.bitmap_bucket_number("_no").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_no")).alias("_map")
    )
    near = held.select(by, key).join(maps, key).groupBy(by, "_bucket").agg(F.bitmap_count(F.bitmap_or_agg("_map")).alias("_c"))
    return near.groupBy(by).agg((F.sum("_c") - 1).cast("bigint").alias("degree"))


def conflict_components(rows: DataFrame, by: str = "batch_id", key: str = "transaction_id") -> DataFrame:
    """Per linked batch: its component (smallest batch id in it), the
    component's size and the batch's number of distinct neighbours."""
    pairs = checkpoint(shared_pairs(rows, by, key))
    labels = components(pairs, by, key)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_batches"))
    deg = neighbour_counts(pairs, by, key)
    return (
        labels.join(sizes, "label").join(deg, by)
        .select(by, F.col("label").alias("component"), "component_batches", "degree")
    )


def greedy_load_order(eligible_rows: DataFrame, by: str = "batch_id", key: str = "transaction_id",
                      order: str = "received_at") -> DataFrame:
    """Apply eligible batches one by one in (order, batch id) order: a batch
    loads unless it shares an id with a batch loaded before it.

    Returns one row per batch with ``loaded``, ``blocked_by`` (the earliest
    loaded batch it shares an id with) and ``load_seq``.
    """
    batches = eligible_rows.groupBy(by).agg(F.min(order).alias("_o"))
    pos = F.struct(F.col("_o"), F.col(by))
    pairs = checkpoint(
        shared_pairs(eligible_rows, by, key).select(by, key).join(batches, by)
        .withColumn("_pos", pos).select(by, key, "_pos")
    )
    # U undecided, L loaded, B blocked. Batches sharing nothing load at once.
    linked = pairs.select(by).distinct().withColumn("_linked", F.lit(True))
    state = checkpoint(
        batches.join(linked, by, "left")
        .select(by, "_o", F.when(F.col("_linked"), "U").otherwise("L").alias("_st"))
    )
    rounds = Rounds()
    while True:
        ps = pairs.join(state.select(by, "_st"), by)
        per_key = ps.groupBy(key).agg(
            F.min(F.when(F.col("_st") != "B", F.col("_pos"))).alias("_first_open"),
            F.min(F.when(F.col("_st") == "L", F.col("_pos"))).alias("_first_loaded"),
        )
        verdict = (
            ps.where(F.col("_st") == "U").join(per_key, key)
            .groupBy(by).agg(
                F.max((F.col("_first_loaded") < F.col("_pos")).cast("int")).alias("_blocked"),
                F.max((F.col("_first_open") < F.col("_pos")).cast("int")).alias("_waiting"),
            )
        )
        new_state = rounds.keep(
            state.join(verdict, by, "left")
            .select(
                by, "_o",
                F.when(F.col("_st") != "U", F.col("_st"))
                .when(F.col("_blocked") == 1, "B")
                .when(F.col("_waiting") == 1, "U")
                .otherwise("L").alias("_st"),
            )
        )
        undecided = new_state.where(F.col("_st") == "U").count()
        rounds.settle(new_state)
        state = new_state
        if undecided == 0:
            break
    state = checkpoint(state)
    rounds.close()

    loaded_pos = pairs.join(state.where(F.col("_st") == "L").select(by), by) \
        .groupBy(key).agg(F.min("_pos").alias("_lp"))
    blocker = (
        pairs.join(state.where(F.col("_st") == "B").select(by), by)
        .join(loaded_pos, key)
        .groupBy(by).agg(F.min("_lp").alias("_b"))
        .select(by, F.col(f"_b.{by}").alias("blocked_by"))
    )
    loaded = state.where(F.col("_st") == "L").select(by, "_o")
    seq = numbered(loaded, ["_o", by], "load_seq").select(by, "load_seq")
    return (
        state.join(blocker, by, "left").join(seq, by, "left")
        .select(by, (F.col("_st") == "L").alias("loaded"), "blocked_by", "load_seq")
    )

