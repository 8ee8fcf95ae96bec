"""Remove lines that repeat an earlier line of the corpus, exactly or within one character edit.

Two lines within one edit become equal after deleting at most one character from each. Every line
therefore emits hashed keys for itself and all its one-character deletions; lines that share a key are
compared, and the earliest stays. The key is the exclusive-or of the hashes of the line's characters,
so a deletion takes one operation and equal deletions always meet; lines that meet by chance are told
apart by their true edit distance.

Few lines have a near twin at all. One edit leaves the first or the second half of a line as it was, so
only lines that share a half with another line go on to the deletions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.text import broadcast_if_small, content, packed, stored, unpacked


def _half_keys(line: Column) -> Column:
    """Hashes of both halves, for the line as the shorter (or equal) and as the longer of a pair."""
    n = F.char_length(line)
    keys = []
    for shorter in (n, n - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(shorter, F.lit("first"), F.substring(line, F.lit(1), half)),
                 F.xxhash64(shorter, F.lit("second"), F.right(line, shorter - half))]
    return F.array(*keys)


def _deletion_keys(line: Column) -> Column:
    """The key of the line and of each line that one deletion makes of it."""
    hashes = F.transform(F.split(line, ""), lambda c: F.xxhash64(c))
    whole = F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))
    single = F.transform(F.array_distinct(hashes), lambda h: F.struct(whole.alias("all"), h.alias("gone")))
    return F.array_union(F.array(whole), F.transform(single, lambda x: x["all"].bitwiseXOR(x["gone"])))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line that is not blank: ``at`` (document key, hash of its text, line number), ``digest`` and ``line``."""
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("whole"),
                       F.posexplode(F.split(content(F.col(text)), "\n")).alias("number", "line"))
    return rows.where(F.trim("line") != "").select(
        F.struct(F.col("id").isNull().alias("unnamed"), "id", "whole", "number").alias("at"),
        F.unhex(F.md5("line")).alias("digest"), "line")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", near_from: int = 20) -> DataFrame:
    """``at`` of every line that repeats an earlier one, and ``near``: true if only a near twin came earlier."""
    lines = _lines(docs, key, text)
    halves = F.when(F.char_length("line") >= near_from, _half_keys(F.col("line")))
    seen = stored(lines.select("at", "digest", halves.alias("halves")), "line_places")
    distinct = seen.groupBy("digest").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("times"),
                                          F.first("halves").alias("halves"))
    distinct = stored(distinct, "distinct_lines")

    half = distinct.select("digest", F.explode("halves").alias("half"))
    shared = half.groupBy("half").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low < high")
    paired = stored(half.join(shared, "half", "left_semi").select("digest").distinct(), "lines_sharing_a_half")
    texts = (lines.select("digest", "line").join(broadcast_if_small(paired), "digest", "left_semi")
             .groupBy("digest").agg(F.first("line").alias("line")))
    texts = stored(texts.join(distinct.select("digest", "first"), "digest"), "near_line_texts")

    keys = stored(texts.select("digest", "first", F.explode(_deletion_keys(F.col("line"))).alias("deletion")),
                  "line_deletions")
    earlier = keys.select("deletion", F.col("digest").alias("kept"), F.col("first").alias("kept_first"))
    pairs = (keys.join(earlier, "deletion").where(F.col("kept_first") < F.col("first"))
             .select("digest", "kept").distinct())
    kept_text = texts.select(F.col("digest").alias("kept"), F.col("line").alias("kept_line"))
    near = (pairs.join(texts.select("digest", "line"), "digest").join(kept_text, "kept")
            .where(F.levenshtein("line", "kept_line", 1) >= 0).select("digest", F.lit(True).alias("near")).distinct())

    lost = (distinct.join(near, "digest", "left").where((F.col("times") > 1) | F.col("near"))
            .select("digest", "first", F.coalesce("near", F.lit(False)).alias("near")))
    # Read back from files, both sides of this join are plain shuffles, and a very common line can be split.
    lost = stored(lost, "repeated_lines")
    return (seen.select("at", "digest").join(lost, "digest")
            .where(F.col("near") | (F.col("at") > F.col("first")))
            .select("at", (F.col("near") & (F.col("at") == F.col("first"))).alias("near")))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", near_from: int = 20,
                        out: str = "lines") -> DataFrame:
    """The documents without repeated lines, and ``n_lines``, ``n_removed`` and ``n_near`` in a struct ``out``.

    Lines are ordered by document key, then by place. A line goes if an equal line came earlier, or, from
    ``near_from`` characters on, one within a single insertion, deletion or replacement; shorter lines
    differ too much by one edit. Lines are judged on the input, blank lines always stay, and a null text
    stays null. Rows that repeat key and text are one document and are treated alike; rows without a key
    come last. Every row of ``docs`` is returned.
    """
    found = repeated_lines(docs, key, text, near_from)
    gone = (found.groupBy(F.col("at.id").alias("_id"), F.col("at.whole").alias("_whole"))
            .agg(F.collect_set("at.number").alias("_gone"), F.count(F.when(F.col("near"), 1)).alias("_near")))
    rows = packed(docs, id=F.col(key), text=F.col(text), whole=F.xxhash64(F.col(text)))
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("_id")) & (F.col("whole") == F.col("_whole")), "left")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_gone", i)), "\n")
    counts = F.struct(F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                      F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"),
                      F.coalesce("_near", F.lit(0)).alias("n_near"))
    cleaned = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)
    return unpacked(joined, docs, **{text: cleaned, out: counts})
