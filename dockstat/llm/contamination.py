"""Benchmark items inside documents, by SimHash windows and multi-index Hamming blocks.

Texts are lower-case words; a shingle is five of them. For each item the documents' windows
of the item's size are compared with it:

1. A window as similar as 0.8 has 8 of 9 shingles in common with its item, in any order. So
   windows are counted at every place, and those with fewer shingles that any item of their
   size holds are left out: they can't be similar enough. Each shared shingle adds 1 where the
   first window that holds it starts and takes it off behind the last; a running sum of these
   marks counts all windows at once.
2. Each window and item gets a 128-bit SimHash, for which Spark sums the bits of its shingles'
   hashes, two bits to a number. Fingerprints are cut into 16 blocks of 8
   bits. Two that differ in at most 31 bits differ in at most one bit of some block, so an
   equi-join on the blocks, with each item's one-bit neighbours, finds every such pair.
3. Pairs within the radius are verified by the exact similarity of their shingles, weighted
   by count: the n-th occurrence of a shingle only matches an n-th one.

Everything runs in built-in SQL functions. Defined results: null and empty texts and items
below five words never match; an item that repeats in a document is reported once, at its
best place, among equals where most shingles stand as in the item; repeated rows give the same pairs once; other columns are ignored.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat import workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 31
_BROADCAST_ROWS = 1_000_000
_PLACE = ["doc_id", "text_id", "length", "size", "first"]


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once, also if ``then`` uses it in a loop."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words; null if there are fewer words."""
    return F.when(
        F.size(words) >= SHINGLE_WORDS,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
            lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(SHINGLE_WORDS))),
        ),
    )


def _hashed(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``text_id`` (rows may share a key) and the text's ``shingles``; short texts drop out."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    # Both are made inside the generator, where Spark can't put them off until each shingle has a row.
    text = F.struct(F.xxhash64("text").alias("text_id"), _with(words, _shingles).alias("shingles"))
    return texts.select(key, F.inline(F.filter(F.array(text), lambda row: row["shingles"].isNotNull())))


def _numbered(shingles: Column) -> Column:
    """Each shingle hashed with its number among the equal ones, in linear time: equal shingles
    are neighbours once sorted."""

    def of_sorted(s):
        starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i) != F.get(s, F.greatest(i - 1, F.lit(0)))))

        def of_runs(starts):
            ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(s)))
            return F.flatten(F.zip_with(starts, ends, lambda a, b: F.transform(F.sequence(a, b - 1), lambda i: F.xxhash64(F.get(s, i), i - a))))

        return _with(starts, of_runs)

    return _with(F.sort_array(shingles), of_sorted)


def _fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys and ``print``, two numbers of 64 bits, each bit the majority among the hashes of
    the group's ``shingle`` rows."""
    hashes = (F.col("shingle"), F.xxhash64("shingle", F.lit(1)))
    pair = F.lit(1 << 32 | 1)  # the sums of two bits, 32 apart, share a number
    sums = [F.sum(F.shiftrightunsigned(x, bit).bitwiseAND(pair)).alias(f"bits_{n}_{bit}") for n, x in enumerate(hashes) for bit in range(32)]
    voted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("votes"), *sums)

    def majority(n):
        bits = []
        for bit in range(32):
            both = F.col(f"bits_{n}_{bit}")
            for count, value in ((both.bitwiseAND(F.lit((1 << 32) - 1)), 1 << bit), (F.shiftrightunsigned(both, 32), 1 << (bit + 32))):
                signed = value - (1 << 64) if value >> 63 else value
                bits.append(F.when(count * 2 > F.col("votes"), F.lit(signed).cast("long")).otherwise(F.lit(0).cast("long")))
        return reduce(Column.bitwiseOR, bits)

    return voted.select(*keys, F.array(majority(0), majority(1)).alias("print"))


def _blocks() -> Column:
    """The fingerprint's 16 blocks, each with its number in the higher bits."""

    def block(i):
        byte = F.call_function("shiftrightunsigned", F.get("print", F.floor(i / 8).cast("int")), i % 8 * 8).bitwiseAND(F.lit(255))
        return byte + i * 256

    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(15)), block)).alias("block")


def _window_starts(documents: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Where windows start that share enough shingles with items of their size."""
    known = items.select("size", F.explode("shingles").alias("shingle")).distinct()
    if known.count() <= _BROADCAST_ROWS:
        known = F.broadcast(known)
    place, size = F.col("place"), F.col("size")
    hits = (
        _hashed(documents, "doc_id")
        .select("doc_id", "text_id", F.size("shingles").alias("length"), F.posexplode("shingles").alias("place", "shingle"))
        .join(known, "shingle")
        .select("doc_id", "text_id", "length", "size", "place")
        .distinct()
    )
    behind = F.greatest(F.lit(0), F.least(place, F.col("length") - size)) + 1
    marks = F.array(F.struct(F.greatest(F.lit(0), place - size + 1).alias("first"), F.lit(1).alias("step")), F.struct(behind.alias("first"), F.lit(-1).alias("step")))
    text = ["doc_id", "text_id", "length", "size"]
    steps = hits.select(*text, F.inline(marks)).groupBy(*text, "first").agg(F.sum("step").alias("step"))
    along = Window.partitionBy(*text).orderBy("first")
    counted = steps.withColumn("common", F.sum("step").over(along)).withColumn("next", F.lead("first").over(along))
    needed = similarity / (1 + similarity) * (size + F.least("size", "length")) - 1e-6
    return counted.where(F.col("next").isNotNull() & (F.col("common") >= needed)).select(*text, F.explode(F.sequence("first", F.col("next") - 1)).alias("first"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``similarity`` for each item a document holds."""
    workspace.shared_dir(documents.sparkSession)
    items = _hashed(benchmark, "item_id").distinct().withColumn("size", F.size("shingles"))
    starts = _window_starts(documents, items, similarity).checkpoint()
    held = _hashed(documents.join(starts.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi"), "doc_id")

    def windows(places: DataFrame) -> DataFrame:
        """The places with their windows' shingles."""
        return held.join(places, ["doc_id", "text_id"]).withColumn("window", F.slice("shingles", F.col("first") + 1, F.col("size"))).drop("shingles")

    one_off = F.array(*(F.lit(flip).cast("long") for flip in (0, *(1 << bit for bit in range(8)))))
    item_keys = ["item_id", "text_id", "size"]
    index = (
        _fingerprints(items.select(*item_keys, F.explode("shingles").alias("shingle")), item_keys)
        .select("item_id", F.col("text_id").alias("item_text"), "size", F.col("print").alias("item_print"), _blocks())
        .withColumn("flip", F.explode(one_off))
        .withColumn("block", F.col("block").bitwiseXOR(F.col("flip")))
    )
    apart = sum(F.bit_count(F.get("print", F.lit(i)).bitwiseXOR(F.get("item_print", F.lit(i)))) for i in (0, 1))
    near = (
        _fingerprints(windows(starts).select(*_PLACE, F.explode("window").alias("shingle")), _PLACE)
        .select("*", _blocks())
        .join(index, ["size", "block"])
        .where(apart <= RADIUS)
        .select(*_PLACE, "item_id", "item_text")
        .distinct()
    )
    wanted = items.select("item_id", F.col("text_id").alias("item_text"), F.col("shingles").alias("item"), _numbered(F.col("shingles")).alias("item_numbered"))
    # Numbers are only needed if shingles repeat on both sides.
    repeats = (F.size("item") > F.size(F.array_distinct("item"))) & (F.size("window") > F.size(F.array_distinct("window")))
    common = F.when(repeats, F.size(F.array_intersect("item_numbered", _numbered(F.col("window"))))).otherwise(F.size(F.array_intersect("item", "window")))
    in_place = F.size(F.filter(F.zip_with("item", "window", lambda x, y: x == y), lambda same: same)).alias("in_place")
    pairs = windows(near).join(wanted, ["item_id", "item_text"]).select("doc_id", "item_id", "first", in_place, common.alias("common"), (F.size("item") + F.size("window")).alias("both"))
    alike = (F.col("common") / (F.col("both") - F.col("common"))).alias("similarity")
    found = pairs.select("doc_id", "item_id", alike, "in_place", (-F.col("first")).alias("back")).where(F.col("similarity") >= similarity)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", "in_place", "back")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.similarity")
