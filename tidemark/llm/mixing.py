"""Mixes document sources to target weights in equal blocks of words.

Sources get a target number of words. The targets are paid out in equal blocks
by the Sainte-Lague rule: each block goes to the shard of a source with the
highest quotient of its target and an odd number, which gives whole quotas that
are fair to small and large sources alike. A shard then takes its quota of
blocks from its documents in an order set by a seed, starting over when it is
to repeat them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sinks.files import materialize

# White space that parts words.
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def share_out(sources: DataFrame, ratio: float, most_repeats: float) -> DataFrame:
    """Adds ``target`` to ``sources(source, weight, source_size)``, one row per source.

    The targets add up to ``ratio`` times all sizes, by weight. None goes above
    ``most_repeats`` times its source's size; what is above goes to the others
    by weight until none is. With ascending limit per weight, the sources held
    at their limit come first.
    """
    limit = F.col("source_size") * F.lit(most_repeats)
    everywhere = Window.partitionBy()
    earlier = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    total = F.sum("source_size").over(everywhere) * F.lit(ratio)
    level = (total - before(limit)) / (F.sum("weight").over(everywhere) - before(F.col("weight")))
    ranked = sources.withColumns({"limit": limit, "level": level, "total": total}) \
        .withColumn("held", F.col("limit") <= F.col("level") * F.col("weight"))
    held = lambda c: F.sum(F.when(F.col("held"), F.col(c)).otherwise(0.0)).over(everywhere)
    free = F.sum(F.when(~F.col("held"), F.col("weight"))).over(everywhere)
    return ranked.withColumn("target", F.when(F.col("held"), F.col("limit"))
                             .otherwise((F.col("total") - held("limit")) * F.col("weight") / free)) \
        .drop("limit", "level", "total", "held")


def apportion(parties: DataFrame, seats: Column, votes: str = "votes") -> DataFrame:
    """Adds ``seats`` to ``parties(source, shard, votes)`` by the Sainte-Lague rule.

    ``seats`` is the total to hand out. Two divisors bracket the final one: with
    the larger nobody gets a seat too many, with the smaller nobody one too few.
    Only the seats between them, at most two per party on average, are ranked.
    """
    everywhere = Window.partitionBy()
    drawn = parties.withColumns({"all_votes": F.sum(votes).over(everywhere), "parties": F.count("*").over(everywhere)}) \
        .withColumn("all_seats", seats)
    rounded = lambda total: F.floor(F.greatest(total, F.lit(0)) * F.try_divide(F.col(votes), F.col("all_votes")) + 0.5)
    drawn = drawn.withColumns({
        "sure": F.coalesce(rounded(F.col("all_seats") - F.col("parties") / 2 - 1), F.lit(0)),
        "possible": F.coalesce(rounded(F.col("all_seats") + F.col("parties") / 2 + 1), F.lit(0))}) \
        .withColumn("left", F.col("all_seats") - F.sum("sure").over(everywhere))
    contested = drawn.where("possible > sure").withColumn("seat", F.explode(F.sequence("sure", F.col("possible") - 1)))
    best = Window.orderBy((F.col(votes) / (2 * F.col("seat") + 1)).desc(), "source", "shard")
    won = contested.withColumn("place", F.row_number().over(best)).where("place <= left") \
        .groupBy(F.col("source").alias("of"), F.col("shard").alias("in_shard")).agg(F.count("*").alias("won"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in_shard"))
    return drawn.join(won, same, "left").select(
        *parties.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("seats"))


def _items(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """Documents as ``row_hash, id, source, size, copies``: identical rows are one item with a count."""
    return docs.select(row_hash(docs).alias("row_hash"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size")) \
        .groupBy("row_hash", "id", "source", "size").agg(F.count("*").alias("copies"))


def row_hash(docs: DataFrame) -> Column:
    """A hash of all columns that tells rows apart. Maps have no hash of their own and are taken as JSON."""
    plain = lambda f: F.to_json(F.struct(F.col(f"`{f.name}`"))) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`")
    return F.xxhash64(F.struct(*(plain(f).alias(f"c{i}") for i, f in enumerate(docs.schema))))


def plan_mix(docs: DataFrame, weigh: Column, ratio: float = 1.0, most_repeats: float = 2.0, block_words: int = 64,
             shard_items: int = 100_000, seed: int = 7, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text") -> DataFrame:
    """How many words the mix takes of each item of ``docs``: ``items`` with target and ``taken``.

    ``weigh`` gives a source's positive weight from ``source`` and ``place``,
    its place from 0 in code-point order, null last. Returns ``row_hash, id,
    source, size, copies, source_size, target, taken``, where an item stands for
    ``copies`` identical rows and ``taken`` counts the words of all of them.
    Documents without words take part with size 0. The same rows give the same
    plan, however they are stored.
    """
    items = materialize(_items(docs, id_col, source_col, text_col), "mix-items")
    sources = items.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"),
                                          F.count("*").alias("items"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = materialize(share_out(sources.withColumn("place", F.row_number().over(in_order) - 1)
                                    .withColumn("weight", weigh.cast("double")).drop("place"), ratio, most_repeats),
                          "mix-targets")

    # A large source is dealt into shards, so no task holds more than about ``shard_items`` of it.
    order = F.xxhash64(F.lit(seed), "row_hash")
    length = F.col("size") * F.col("copies")
    known = sources.withColumnRenamed("source", "of")
    dealt = items.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of", "weight").withColumns({
        "order": order, "length": length,
        "shard": F.pmod(F.xxhash64(F.lit(seed + 1), "row_hash"), F.ceil(F.col("items") / shard_items))}).drop("items")
    shards = materialize(dealt.groupBy("source", "shard").agg(
        F.sum("length").alias("shard_size"),
        F.max(F.col("target") / F.greatest("source_size", F.lit(1))).alias("times")) \
        .withColumn("votes", F.col("shard_size") * F.col("times")), "mix-shards")
    quotas = materialize(apportion(shards, F.round(F.col("all_votes") / block_words)).select(
        F.col("source").alias("of"), F.col("shard").alias("in_shard"), "shard_size",
        F.least(F.col("seats") * block_words, F.floor(F.col("shard_size") * most_repeats)).alias("quota")),
        "mix-quotas")

    along = Window.partitionBy("source", "shard").orderBy("order", "row_hash", "id")
    end = F.sum("length").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = dealt.withColumn("end", end).join(
        quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in_shard")))
    rounds = F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1)))
    last = F.least("end", F.col("quota") - rounds * F.col("shard_size")) - (F.col("end") - F.col("length"))
    return placed.select("row_hash", "id", "source", "size", "copies", "source_size", "target",
                         (rounds * F.col("length") + F.greatest(last, F.lit(0))).alias("taken"))


def per_row(plan: DataFrame) -> DataFrame:
    """The plan with one row per document: identical rows share their words evenly."""
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return plan.withColumn("copy", copy).withColumn(
        "taken", F.floor(F.col("taken") / F.col("copies")) + (F.col("copy") <= F.col("taken") % F.col("copies")).cast("long")
    ).drop("copy", "copies")


def take_mix(docs: DataFrame, plan: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document appears once for each time that the plan takes it whole; a
    document at the edge of a quota appears with its first words only. A
    document without words cannot be taken and is left out.
    """
    # All that comes from the plan stays under two names, so that ``docs`` may have columns named like the plan's.
    wanted = per_row(plan.where("taken > 0")).groupBy("row_hash", "size", "taken").agg(F.count("*").alias("rows")) \
        .select(F.col("row_hash").alias("__row_hash"), F.struct("size", "taken", "rows").alias("__mix"))
    size, times, rows = (F.col(f"__mix.{c}") for c in ("size", "taken", "rows"))
    # Identical rows leave each task once; the plan says how often they come back.
    tagged = docs.withColumn("__row_hash", row_hash(docs))
    repeated = plan.where("copies > 1").select(F.col("row_hash").alias("__row_hash")).distinct()
    single = tagged.join(repeated, "__row_hash", "left_anti")
    merged = tagged.join(repeated, "__row_hash", "left_semi").groupBy("__row_hash").agg(
        *(F.first(f"`{c}`").alias(c) for c in docs.columns)).select(tagged.columns)
    words = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(rf"[\x20\x09-\x0D]*{_WORD}"), F.lit(0))
    part = F.array_join(F.slice(words, F.lit(1), (times % size).cast("int")), "")
    whole = F.array_repeat(F.col(f"`{text_col}`"), F.floor(times / size).cast("int"))
    texts = F.when(times % size == 0, whole).otherwise(F.concat(whole, F.array(part)))
    return single.unionByName(merged).join(wanted, "__row_hash") \
        .withColumn("__text", F.explode(F.flatten(F.array_repeat(texts, rows.cast("int"))))) \
        .select(*(F.col("__text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns))
