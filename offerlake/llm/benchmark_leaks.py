"""Benchmark passages found in documents, by SimHash fingerprints of item-sized windows.

1. A window that is similar enough to an item misses few of its shingles.  Of the item's
   neighbouring, not overlapping shingles a known number is therefore left, and so are the
   longest words in them.  Each such word found in a document fixes where the item would
   begin and end, and only item-sized windows with enough of them go on; none that is
   similar enough is lost.
2. Windows and items get 64-bit SimHash fingerprints of their shingles.  The fingerprint is
   cut into one block more than the allowed distance, so two fingerprints within that
   distance agree on a whole block at least, and an index on blocks finds them all.
3. What remains is verified on the shingles themselves, each weighted by how often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.columns import WHITE_SPACE, ascii_lower, stripped
from offerlake.llm.graph import few_or_hashed, settled

SHINGLE_WORDS = 5
# Texts of similarity 0.8 differ in 10 of 64 bits on average, and in over 19 once in 2000 times.
DISTANCE = 19
BITS = 64


def text_words(text: Column, lower=ascii_lower) -> Column:
    return F.split(lower(stripped(text)), f"[{WHITE_SPACE}]+")


def word_shingles(text: Column) -> Column:
    """Hashes of each five neighbouring words in order; null when there are fewer words."""
    words = text_words(text)
    # A lambda's argument names the array, so that the text is split once.
    return F.transform(
        F.array(words),
        lambda w: F.when(
            F.size(w) >= SHINGLE_WORDS,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda at: F.xxhash64(*[F.get(w, at + k) for k in range(SHINGLE_WORDS)])
            ),
        ),
    )[0]


def anchor_words(items: DataFrame, least_similarity: float) -> DataFrame:
    """The longest word of every fifth shingle of each item, and how many of them a similar window keeps.

    ``items`` has ``item``, ``text`` and ``shingles`` (their number).  Words are fully
    lower-cased: they agree wherever exact ones do, and are faster to make for documents.
    """
    words = items.withColumn("words", text_words(F.col("text"), F.lower))
    starts = F.sequence(F.lit(0), F.col("shingles").cast("int") - 1, F.lit(SHINGLE_WORDS))
    longest = F.transform(
        starts,
        lambda start: F.array_max(
            F.transform(
                F.slice("words", start + 1, SHINGLE_WORDS),
                lambda word, k: F.struct(F.char_length(word).alias("size"), (start + k).alias("at"), F.xxhash64(word).alias("word")),
            )
        ),
    )
    missed = F.floor(F.col("shingles") * (1 - least_similarity) / (1 + least_similarity))
    # A word put in or left out shifts what follows, and costs four shingles at least.
    pieces = F.floor(missed / (SHINGLE_WORDS - 1)) + 1
    enough = F.greatest(F.lit(1), F.ceil((F.size(longest) - missed) / pieces))
    return words.select("item", "shingles", enough.alias("enough"), F.explode(longest).alias("anchor")).select(
        "item", "shingles", "enough", "anchor.at", "anchor.word"
    )


def fingerprint(rows: DataFrame, *keys: str) -> DataFrame:
    """SimHash of each group's ``shingle`` values, every occurrence counting."""
    sums = [F.expr(f"sum(shiftright(shingle, {b}) & 1) * 2 > count(*) as bit_{b}") for b in range(BITS)]
    bits = F.expr(" | ".join(f"if(bit_{b}, shiftleft(1L, {b}), 0L)" for b in range(BITS)))
    # Settled, so that later uses of the fingerprint do not each repeat the 64 sums in their plan.
    return settled(rows.groupBy(*keys).agg(*sums).select(*keys, bits.alias("print")))


def print_blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into DISTANCE + 1 numbered blocks of bits."""
    ends = [round(i * BITS / (DISTANCE + 1)) for i in range(DISTANCE + 2)]
    cuts = F.expr(f"sequence(0, {DISTANCE})"), F.expr(f"array({', '.join(map(str, ends))})")
    return F.transform(
        cuts[0],
        lambda i: F.struct(
            i.alias("block"),
            # Shift out what lies above the block, then what lies below it.
            F.call_function("shiftrightunsigned", F.call_function("shiftleft", fingerprint, BITS - F.get(cuts[1], i + 1)), BITS - F.get(cuts[1], i + 1) + F.get(cuts[1], i)).alias("bits"),
        ),
    )


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """List the documents that hold a benchmark item, or nearly one.

    ``docs`` has ``doc_id`` (unique) and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  All texts that share an item's id are searched.  An
    item is held when a window of as many words has a weighted shingle similarity (sum of
    the smaller counts over sum of the larger ones) of at least ``least_similarity``.
    Words are split at ASCII white space, with A-Z lower-cased.  Returns one row per
    document and item: ``doc_id``, ``item_id``, ``first_word`` (from 0) and ``n_words`` of
    the best window, the first on ties, and its ``similarity``.  Items and texts of fewer
    than five words, or null, match nothing, and neither do rows without an id.  A repeated
    document is listed once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Different texts may share an id, so each is searched under a key of its own.
    benchmark = benchmark.filter("item_id is not null").select("item_id", "text", F.xxhash64("item_id", "text").alias("item")).distinct()
    item_shingles = settled(benchmark.select("item", F.posexplode(word_shingles(F.col("text"))).alias("at", "shingle")))
    sizes = item_shingles.groupBy("item").agg((F.max("at") + 1).alias("shingles"))
    items = fingerprint(item_shingles, "item").join(sizes, "item")

    texts = benchmark.join(sizes, "item")
    anchors = settled(anchor_words(texts, least_similarity))
    words = docs.select("doc_id", F.posexplode(text_words(F.col("text"), F.lower)).alias("place", "word")).select(
        "doc_id", "place", F.xxhash64("word").alias("word")
    )
    first = F.col("place") - F.col("at")
    windows = settled(
        words.join(few_or_hashed(anchors), "word")
        .groupBy("doc_id", first.alias("first"), "item", "shingles", "enough")
        .agg(F.count("*").alias("found"))
        .filter("found >= enough")
        # An item whose first words are cut off would begin before the text; its window is the text's first.
        .select("doc_id", F.greatest(F.lit(0), "first").alias("first"), "shingles")
        .distinct()
    )

    wanted = settled(windows.select("doc_id").distinct())
    texts = docs.join(few_or_hashed(wanted), "doc_id").select("doc_id", F.posexplode(word_shingles(F.col("text"))).alias("place", "shingle"))
    places = windows.withColumn("place", F.explode(F.sequence("first", F.col("first") + F.col("shingles") - 1)))
    filled = settled(places.join(texts, ["doc_id", "place"]).select("doc_id", "first", "shingles", "shingle"))

    window = ["doc_id", "first", "shingles"]
    blocks = fingerprint(filled, *window).withColumn("part", F.explode(print_blocks(F.col("print"))))
    item_blocks = items.select("item", "shingles", F.col("print").alias("item_print"), F.explode(print_blocks(F.col("print"))).alias("part"))
    close = (
        blocks.join(item_blocks, ["shingles", "part"])
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= DISTANCE)
        .select(*window, "item")
        .distinct()
    )
    counted = filled.groupBy(*window, "shingle").agg(F.count("*").alias("times"))
    item_counted = item_shingles.groupBy("item", "shingle").agg(F.count("*").alias("item_times"))
    shared = close.join(counted, window).join(item_counted, ["item", "shingle"]).groupBy(*window, "item").agg(F.sum(F.least("times", "item_times")).alias("shared"))
    similarity = F.col("shared") / (2 * F.col("shingles") - F.col("shared"))
    return (
        shared.withColumn("similarity", similarity)
        .filter(F.col("similarity") >= least_similarity)
        .join(benchmark.select("item", "item_id"), "item")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first")).alias("back"), "shingles")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), (F.col("best.shingles") + SHINGLE_WORDS - 1).alias("n_words"), "best.similarity")
    )
