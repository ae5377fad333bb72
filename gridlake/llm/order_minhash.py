"""Order MinHash fingerprints of texts, sensitive to edit distance, in SQL functions only.

The k-mers of a text are its runs of ``WORDS`` words. Each gets the number of earlier
equal k-mers, so repeated ones differ, and a hash of both. The hashes are dealt over the
slots of the fingerprint; a slot keeps its two least hashes in the order in which they
stand in the text and hashes that pair. Texts agree in a slot if the same k-mers came out
least and stand in the same order, which edits and moved passages both disturb.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.frames import written

WORDS = 2
#: Longer words go on as single characters, so that texts without white space have k-mers too.
LONGEST_WORD = 16
SLOT_BITS = 5
PLACE_BITS = 26
#: Keys per window when documents are put side by side in key order.
KEYS_TOGETHER = 2048


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _kind(value: Column) -> Column:
    return F.shiftright(value, PLACE_BITS)


def _at(hash_: Column, place: Column) -> Column:
    """A hash whose low bits are a place in the text."""
    low = F.lit((1 << PLACE_BITS) - 1).cast("long")
    return hash_.bitwiseAND(F.bitwise_not(low)).bitwiseOR(place.bitwiseAND(low))


def _slot(value: Column) -> Column:
    return F.shiftright(value, 64 - SLOT_BITS)


def _numbered(kmers: Column) -> Column:
    """From sorted k-mer hashes with places: hashes of k-mer and occurrence, with places.

    Equal k-mers stand together in text order. The first of a run is found by steps of
    falling powers of two, so long runs cost little.
    """
    def first(value: Column, i: Column) -> Column:
        def step(at: Column, size: Column) -> Column:
            same = _kind(F.get(kmers, F.greatest(at - size, F.lit(0)))) == _kind(value)
            return F.when((at >= size) & same, at - size).otherwise(at)

        return F.aggregate(F.array(*[F.lit(1 << s) for s in range(PLACE_BITS - 1, -1, -1)]), i, step)

    def of(value: Column, i: Column) -> Column:
        again = _kind(F.get(kmers, i - 1)) == _kind(value)
        return _at(F.xxhash64(F.when(again, i - first(value, i)).otherwise(F.lit(0)), _kind(value)), value)

    return F.transform(kmers, of)


def _pairs(hashes: Column) -> Column:
    """The two least hashes of each slot, in text order, as one hash; ``hashes`` are sorted."""
    least = F.filter(hashes, lambda v, i: (i < 2) | (_slot(F.get(hashes, i - 2)) != _slot(v)))

    def of(found: Column) -> Column:
        def pair(v: Column, i: Column) -> Column:
            after = F.get(found, i + 1)
            alone = after.isNull() | (_slot(after) != _slot(v))
            low = F.lit((1 << PLACE_BITS) - 1).cast("long")
            in_order = v.bitwiseAND(low) < after.bitwiseAND(low)
            both = F.when(in_order, F.xxhash64(_kind(v), _kind(after))).otherwise(F.xxhash64(_kind(after), _kind(v)))
            begins = (i == 0) | (_slot(F.get(found, i - 1)) != _slot(v))
            return F.when(begins, F.when(alone, F.xxhash64(_kind(v))).otherwise(both))

        return F.array_compact(F.transform(found, pair))

    return _let(least, of)


def _short(words: Column) -> Column:
    """The words, with the characters of long ones after the first ``LONGEST_WORD`` on their own."""
    is_long = lambda word: F.length(word) > LONGEST_WORD
    cut = lambda word: F.concat(F.array(F.substring(word, 1, LONGEST_WORD)), F.split(F.substr(word, F.lit(LONGEST_WORD + 1)), ""))
    parts = F.transform(words, lambda word: F.when(is_long(word), cut(word)).otherwise(F.array(word)))
    return F.when(F.exists(words, is_long), F.flatten(parts)).otherwise(words)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: a hash for each slot that some k-mer falls in.

    Words are what white space separates; after ``LONGEST_WORD`` characters of a word, each
    further one is a word of its own. A text of fewer than ``WORDS`` words has one k-mer.
    Null texts are empty, and an empty text is one empty word.
    """
    def kmers(words: Column) -> Column:
        of = lambda word, i: _at(F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WORDS)]), i.cast("long"))
        return F.sort_array(F.slice(F.transform(words, of), F.lit(1), F.greatest(F.lit(1), F.size(words) - (WORDS - 1))))

    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return _let(_let(_let(_let(words, _short), kmers), lambda k: F.sort_array(_numbered(k))), _pairs)


def likeness(a: Column, b: Column) -> Column:
    """The share of slots in which two fingerprints agree, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))


def as_text(slots: Column) -> Column:
    return F.array_join(F.transform(slots, lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def _heads(docs: DataFrame, key: str) -> DataFrame:
    """For each group of keys the text that follows its lowest key: group, head.

    Where keys lie far apart there are as many groups as documents, so groups are put in
    order range by range. Only the ranges themselves, one for each shuffle partition, are
    put in order by a single task.
    """
    tops = docs.groupBy(F.floor(F.col(key) / KEYS_TOGETHER).alias("group")).agg(F.max(key).alias("top"))
    tops = written(tops.repartitionByRange("group").withColumn("range", F.spark_partition_id()), "group-tops")
    falling = Window.orderBy(F.col("range").desc())
    ranges = tops.groupBy("range").agg(F.max("top").alias("top"))
    ranges = ranges.select("range", F.coalesce(F.lead("top").over(falling), F.first("top").over(falling)).alias("onward"))
    within = Window.partitionBy("range").orderBy(F.col("group").desc())
    tops = tops.withColumn("head", F.lead("top").over(within)).join(F.broadcast(ranges), "range")
    # Stored, so that Spark knows how few there are before it joins them with the texts.
    tops = written(tops.select("group", F.coalesce("head", "onward").alias(key)), "group-heads")
    return docs.join(tops, key).groupBy("group").agg(F.min_by("text", F.xxhash64("text")).alias("head"))


def edit_report(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Fingerprints of every text and of its edited copy, with how alike they are.

    The edited copy has the last third of the characters replaced by as many from the
    beginning of the next document by falling key (after the last comes the first); a
    single document follows itself. Documents that share a key follow each other in the order
    of a hash of their texts. Documents with a null key have no place in that order, so each of
    them follows itself too. Null texts are empty.
    """
    docs = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    alone = docs.where(F.col(key).isNull()).withColumns({"slots": fingerprint(F.col("text")), "next": F.col("text")})
    docs = docs.where(F.col(key).isNotNull())
    heads = _heads(docs, key).withColumn("head_slots", fingerprint(F.col("head")))
    docs = docs.withColumns({"slots": fingerprint(F.col("text")), "group": F.floor(F.col(key) / KEYS_TOGETHER)})
    # Neighbouring keys meet in windows of bounded size; the heads lead from group to group.
    falling = Window.partitionBy("group").orderBy(F.col(key).desc(), F.xxhash64("text"))
    docs = docs.withColumns({"next": F.lead("text").over(falling), "next_slots": F.lead("slots").over(falling)})
    docs = docs.join(heads, "group").withColumns({
        "next_slots": F.when(F.col("next").isNull(), F.col("head_slots")).otherwise(F.col("next_slots")),
        "next": F.coalesce("next", "head"),
    })
    columns = [key, "text", "slots", "next", "next_slots"]
    docs = docs.select(*columns).unionByName(alone.withColumn("next_slots", F.col("slots")).select(*columns))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substr("next", F.lit(1), third))
    docs = docs.withColumn("edited", edited).withColumn("edited_slots", fingerprint(F.col("edited")))
    return docs.select(
        key, "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("slots")).alias("fingerprint"), as_text(F.col("edited_slots")).alias("edited_fingerprint"),
        likeness(F.col("slots"), F.col("edited_slots")).alias("near_edited"),
        likeness(F.col("slots"), F.col("next_slots")).alias("near_next"),
    )
