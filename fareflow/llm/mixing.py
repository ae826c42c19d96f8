"""Mixing sources to target weights, in fixed-length blocks of words.

Each source is one long stream of words, cut into blocks. An output of many
shards is drawn: every shard takes a multinomial number of blocks from each
source, and the n-th block drawn from a source is found by a pseudorandom
permutation of its block numbers, so nothing is sorted or shuffled to be mixed.
Sources that drew beyond their quota hand the surplus slots to those below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm import text as tx
from fareflow.workspace import shared_root

WORD = r"[^\x20\x09-\x0D]+"
SHARD_BLOCKS = 1024
ROUNDS = 20


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 chosen by ``keys``.

    Every round pairs each place with another and swaps the pair or not by a
    hash of it, which is a permutation for any size.
    """

    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *keys), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, other), turn, *keys) % 2 == 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources in code point order (null last) get ``weights`` in turn and share
    ``share`` times all words by them. None gets more than ``most`` times its
    own words; what is above goes to the others by weight. That leaves one
    level: capped sources lie below it, and the rest get weight times level.
    The table has one row per source, which the windows run over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(x)) for x in weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    )
    fill = F.col("source_size") / F.col("weight")
    order = Window.orderBy(fill, "source_no")
    before, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    cap = F.col("source_size") * most
    level = (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levelled = weighed.withColumns({"fill": fill, "cap": cap, "level": level})
    # The first source in this order that its level does not fill up sets the level of all.
    open_source = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("fill", "source_no", "level"))
    common = F.min(open_source).over(everyone)["level"]
    target = F.least("cap", common * F.col("weight"))
    return levelled.select("source", "source_no", "source_size", target.cast("double").alias("target"))


def _placed(documents: DataFrame, rows_per_bucket: int = 10_000) -> DataFrame:
    """Add ``start``, the place of each document's first word in its source's stream.

    Documents are ordered by hash buckets and by key inside them; only one total
    per bucket is summed across a source.
    """
    buckets = documents.count() // rows_per_bucket + 1
    rows = documents.withColumn("bucket", F.pmod(F.xxhash64("id", "version"), F.lit(buckets)))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("_n"))
    offsets = offsets.select("source_no", "bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("id", "version").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(inside), F.lit(0))
    return rows.withColumn("_start", start).join(offsets, ["source_no", "bucket"]).withColumn("start", F.col("_offset") + F.col("_start")).drop("_offset", "_start", "bucket")


def draw_blocks(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """The mixed output: ``shard``, ``slot``, ``source_no``, ``pass`` and the ``block`` of the source.

    A source's quota is its target in blocks; whole passes over it take every
    block once, so no block comes more often than the target's passes, rounded up.
    """
    size, words = F.col("source_size"), F.lit(block_words)
    passes = F.floor(F.col("target") / size)
    blocks = F.ceil(size / words)
    quotas = targets.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), (passes * blocks + F.least(blocks, F.round((F.col("target") - passes * size) / words))).cast("long").alias("quota")
    )
    everyone = Window.partitionBy()
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    quotas = quotas.withColumns({"slots": F.sum("quota").over(everyone), "below": F.coalesce(F.sum("quota").over(upto), F.lit(0))}).checkpoint()
    shards = F.ceil(F.col("slots") / SHARD_BLOCKS)
    # A slot's source is the one whose share of [0, 1) holds the slot's random number: in order of
    # these numbers, the last share that began. Shares are repeated per shard, so shards stay apart.
    begins = quotas.where("quota > 0").select(
        F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)).alias("shard"), F.lit(-1).cast("long").alias("slot"), (F.col("below") / F.col("slots")).alias("at"), "source_no"
    )
    slots = (
        quotas.agg(F.max("slots").alias("slots"))
        .where("slots > 0")
        .select("slots", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)).alias("shard"))
        .repartition("shard")
        .select("shard", F.explode(F.sequence(F.col("shard") * SHARD_BLOCKS, F.least("slots", (F.col("shard") + 1) * SHARD_BLOCKS) - 1)).alias("slot"))
    )
    chance = F.shiftrightunsigned(F.xxhash64("slot", F.lit(seed)), 11) / F.lit(float(1 << 53))
    points = begins.unionByName(slots.select("shard", "slot", chance.alias("at"), F.lit(None).cast("int").alias("source_no")))
    running = Window.partitionBy("shard").orderBy("at", "slot").rowsBetween(Window.unboundedPreceding, 0)
    drawn = points.withColumn("source_no", F.last("source_no", ignorenulls=True).over(running)).where("slot >= 0")
    drawn = drawn.withColumn("turn", F.row_number().over(Window.partitionBy("shard", "source_no").orderBy("slot")) - 1).select("shard", "slot", "source_no", "turn").checkpoint()
    counts = drawn.groupBy("source_no", "shard").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("source_no", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = quotas.join(counts.groupBy("source_no").agg(F.sum("n").alias("drawn")), "source_no", "left").na.fill(0, ["drawn"])
    over, under = F.greatest(F.col("drawn") - F.col("quota"), F.lit(0)), F.greatest(F.col("quota") - F.col("drawn"), F.lit(0))
    totals = totals.withColumns({"over": F.coalesce(F.sum(over).over(upto), F.lit(0)), "under": F.coalesce(F.sum(under).over(upto), F.lit(0))}).drop("slots", "below").checkpoint()
    numbered = drawn.join(before, ["source_no", "shard"]).join(totals, "source_no").withColumn("nth", F.col("before") + F.col("turn"))
    kept = numbered.where("nth < quota").select("shard", "slot", "source_no", "blocks", "nth")
    spare = numbered.where("nth >= quota").select("shard", "slot", (F.col("nth") - F.col("quota") + F.col("over")).alias("spare"))
    lacking = totals.where("quota > drawn").select(
        "source_no", "blocks", F.posexplode(F.sequence("drawn", F.col("quota") - 1)).alias("_at", "nth"), "under"
    ).select("source_no", "blocks", "nth", (F.col("_at") + F.col("under")).alias("spare"))
    filled = spare.join(lacking, "spare").select("shard", "slot", "source_no", "blocks", "nth")
    turn = F.floor(F.col("nth") / F.col("blocks"))
    return kept.union(filled).select(
        "shard", "slot", "source_no", turn.alias("pass"), permuted(F.col("nth") % F.col("blocks"), F.col("blocks"), F.col("source_no"), turn, F.lit(seed)).alias("block")
    )


def _drawn_documents(documents: DataFrame, key: str, text: str, source: str, block_words: int, seed: int, options: dict) -> tuple[DataFrame, DataFrame]:
    """Sized and placed documents, and the draws of every block that they touch."""
    shared_root(documents.sparkSession)  # names the checkpoint folder where a local session has none
    rows = documents.select(
        F.col(key).alias("id"), F.xxhash64(text).alias("version"), F.col(source).alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).checkpoint()
    targets = source_targets(rows, **options).checkpoint()
    named = targets.withColumnRenamed("source", "_source")
    rows = _placed(rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")).checkpoint()
    draws = draw_blocks(targets, block_words, seed)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    touched = rows.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
    return rows, touched.join(draws.select("source_no", "block", "pass"), ["source_no", "block"])


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", block_words: int = 64, seed: int = 42, **options) -> DataFrame:
    """How many words of each document the mix takes: ``key``, ``size``, ``source_size``, ``target``, ``taken``.

    ``options`` are those of :func:`source_targets`. Null text has no words. The
    same documents give the same mix, whatever their order or partitions.
    """
    rows, drawn = _drawn_documents(documents, key, text, source, block_words, seed, options)
    first, end = F.col("block") * block_words, (F.col("block") + 1) * block_words
    words = F.least(end, F.col("start") + F.col("size")) - F.greatest(first, F.col("start"))
    taken = drawn.groupBy("source_no", "start").agg(F.sum(words).alias("taken"))
    # Documents without words share their place with the next one and take nothing.
    own = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return rows.join(taken, ["source_no", "start"], "left").select(F.col("id").alias(key), "size", "source_size", "target", own.alias("taken"))


def mixed_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", block_words: int = 64, seed: int = 42, **options) -> DataFrame:
    """The mix as documents: one row per document and pass over it, with the words taken in ``text``.

    Other columns repeat. White space before the first word taken is dropped. Documents without words, null text
    included, have no row.
    """
    original = documents.columns
    documents, names = tx.set_apart(documents)
    key, text, source = names[key], names[text], names[source]
    rows, drawn = _drawn_documents(documents, key, text, source, block_words, seed, options)
    twin = Window.partitionBy("id", "version").orderBy("start")
    rows = rows.where("size > 0").withColumn("_twin", F.row_number().over(twin))
    blocks = drawn.groupBy("source_no", "start", "pass").agg(F.collect_set("block").alias("_blocks"))
    plan = rows.join(blocks, ["source_no", "start"]).select("id", "version", "_twin", F.col("start").alias("_start"), F.col("size").alias("_size"), "_blocks")
    marked = documents.withColumn("_version", F.xxhash64(text)).withColumn("_key", F.col(key))
    marked = marked.withColumn("_copy", F.row_number().over(Window.partitionBy("_key", "_version").orderBy("_key")))
    joined = marked.join(plan, F.col("_key").eqNullSafe(F.col("id")) & (F.col("_version") == F.col("version")) & (F.col("_copy") == F.col("_twin")))
    first = F.floor(F.col("_start") / block_words)
    last = F.floor((F.col("_start") + F.col("_size") - 1) / block_words)
    flags = F.transform(F.sequence(first, last), lambda block: F.array_contains("_blocks", block))
    flagged = joined.withColumn("_flags", flags)
    words = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    chosen = F.filter(words, lambda _, at: F.element_at("_flags", (F.floor((F.col("_start") + at) / block_words) - F.floor(F.col("_start") / block_words) + 1).cast("int")))
    part = F.ltrim(F.array_join(chosen, ""))
    whole = F.forall("_flags", lambda flag: flag)
    columns = [F.when(whole, F.col(text)).otherwise(part).alias(text) if name == text else F.col(f"`{name}`") for name in documents.columns]
    return flagged.select(*columns).toDF(*original)
