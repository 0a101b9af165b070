"""Delete runs of lines that repeat an earlier run, over all documents.

A run counts if it holds enough words, on any number of lines: a long line is one
by itself, while short lines that many texts share stay.

The lines from every place on are named by prefix doubling: by their first line,
then their first two, four and so on.  From these names follows the name of the
shortest run that counts.  Places with the same name form an interval of the suffix
array, with that run as their common prefix.  The same is done backwards, so that
the runs of a maximal repeat cover it up to both ends.  In every interval the first
copy stays, and the lines of the others go.  Lines without words are not compared;
they go if they stand between deleted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.llm.tables import stage, unused_name

MIN_WORDS = 20
"""A run has at least this many words."""

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
"""Letters, digits and non-ASCII characters."""


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    # Keys read from a table of their own let Spark split a very frequent one.
    often = rows.groupBy(column).count().where("count > 1").select(column)
    return rows.join(stage(often, "rank-counts"), column)


def _with_levels(rows: DataFrame, least: int) -> DataFrame:
    """Add ``levels``: a name and a size for the first 1, 2, 4, ... lines from every line.

    Two names of one level give the name of twice as many lines.  Names depend on
    the lines alone, so all texts share them without being compared.
    """
    rows = rows.withColumn("level", F.transform("lines", lambda x: F.struct(x["hash"].alias("name"), x["size"].alias("size"))))
    rows = rows.withColumn("levels", F.array().cast("array<struct<n:int,at:array<struct<name:bigint,size:int>>>>"))

    def doubled(x: Column, other: Column) -> Column:
        size = F.least(x["size"] + F.coalesce(other["size"], F.lit(0)), F.lit(least))
        return F.struct(F.xxhash64(x["name"], other["name"]).alias("name"), size.alias("size"))

    n = 1
    while n < least:
        rows = rows.withColumn("levels", F.concat(F.array(F.struct(F.lit(n).alias("n"), F.col("level").alias("at"))), "levels"))
        rows = rows.withColumn("level", F.transform("level", lambda x, i: doubled(x, F.get("level", i + n))))
        n *= 2
    return rows.drop("level")


def _runs(least: int, ahead: bool) -> Column:
    """(run, first, end, next) of the shortest run of size ``least`` from every line, or up to it.

    Levels are tried from the longest down, and taken while the run stays too
    small; one more line completes it.  ``next`` is the place of the compared line
    after the run.
    """

    def shortest(line: Column, i: Column) -> Column:
        def longer(run: Column, level: Column) -> Column:
            more = F.get(level["at"], i + run["n"] if ahead else i + 1 - run["n"] - level["n"])
            size = run["size"] + more["size"]
            taken = F.struct((run["n"] + level["n"]).alias("n"), size.alias("size"), F.xxhash64(run["name"], more["name"]).alias("name"))
            return F.when(size < least, taken).otherwise(run)

        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("name"))
        found = F.when(line["size"] >= least, none).otherwise(F.aggregate("levels", none, longer))
        return F.struct(i.alias("i"), found.alias("found"))

    def last(x: Column) -> Column:
        return x["i"] + x["found"]["n"] if ahead else x["i"] - x["found"]["n"]

    def complete(x: Column) -> Column:
        # A single line is the same run both ways.
        return (x["found"]["size"] + F.get("lines", last(x))["size"] >= least) & (x["found"]["n"] > (-1 if ahead else 0))

    def placed(x: Column) -> Column:
        low, high = (x["i"], last(x)) if ahead else (last(x), x["i"])
        run = F.xxhash64(F.lit(ahead), x["found"]["name"], F.get("lines", last(x))["hash"])
        end = F.get("lines", high)["place"] + 1
        following = F.coalesce(F.get("lines", high + 1)["place"], end)
        return F.struct(run.alias("run"), F.get("lines", low)["place"].alias("first"), end.alias("end"), following.alias("next"))

    return F.transform(F.filter(F.transform("lines", shortest), complete), placed)


def repeated_runs(documents: DataFrame, min_lines: int | None = None, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs): line ranges (first, end) that repeat earlier runs, touching ones joined.

    The earliest copy is the one in the smallest ``doc_id``, and there the first.
    Rows without a ``doc_id`` are not compared.
    """
    least = min_words if min_lines is None else min_lines

    def line(text: Column, place: Column) -> Column:
        words = F.least(F.regexp_count(text, F.lit(WORD)), F.lit(least)) if min_lines is None else F.lit(1)
        return F.struct(place.alias("place"), F.xxhash64(text).alias("hash"), words.alias("size"))

    lines = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["size"] > 0)
    rows = documents.where("doc_id is not null and text is not null").select("doc_id", lines.alias("lines"))
    runs = _with_levels(rows, least).select("doc_id", F.inline(F.concat(_runs(least, True), _runs(least, False))))
    runs = stage(_repeated(stage(runs, "line-runs"), "run"), "repeated-runs")
    start = runs.groupBy("run").agg(F.min(F.struct("doc_id", "first")).alias("start"))
    later = runs.join(stage(start, "run-starts"), "run").where(F.struct("doc_id", "first") > F.col("start"))
    in_order = Window.partitionBy("doc_id").orderBy("first", "end")
    reached = F.max("next").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("first") > F.coalesce(reached, F.lit(-1))
    joined = later.select("doc_id", "first", "end", begins.alias("begins"))
    joined = joined.withColumn("part", F.sum(F.col("begins").cast("int")).over(in_order))
    joined = joined.groupBy("doc_id", "part").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    return joined.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("runs"))


MAX_BITS = 1 << 27
"""Bits (16 MB) that every task gets at most, to tell which texts lose lines."""


def _split_by_loss(rows: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a ``doc_id`` in ``found``, and those that have none.

    Each id sets one bit of a bitmap of bounded size.  An id that shares its bit
    with another one counts as found, which costs a needless comparison only.
    """
    bits = min(MAX_BITS, max(1 << 15, 1 << (64 * found.count()).bit_length()))
    bit, bucket, bitmap = (unused_name(rows, n) for n in ("bit", "bucket", "bitmap"))
    number = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    taken = found.select(number.alias(bit)).groupBy(F.bitmap_bucket_number(bit).alias(bucket))
    taken = F.broadcast(taken.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias(bitmap)))
    marked = rows.withColumn(bit, F.bitmap_bit_position(number)).withColumn(bucket, F.bitmap_bucket_number(number))
    marked = marked.join(taken, bucket, "left")
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, F.col(bit) % 8) == 1, F.lit(False))
    return marked.where(hit).select(*rows.columns), marked.where(~hit).select(*rows.columns)


def drop_repeated_lines(documents: DataFrame, min_lines: int | None = None, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated line runs deleted from ``text``.

    A run has ``min_words`` words or, if ``min_lines`` is given, that many lines
    of any kind, blank ones too.
    Adds ``n_lines`` and ``n_deleted``.  A null text has no lines and stays null;
    an empty one is a single empty line; exact repeats of a row are one document.
    Input columns with the added names are replaced.
    """
    rows = documents.drop("n_lines", "n_deleted")
    runs, lines, kept = (unused_name(rows, n) for n in ("runs", "lines", "kept"))
    found = stage(repeated_runs(rows, min_lines, min_words), "deleted-lines").withColumnRenamed("runs", runs)
    losing, whole = _split_by_loss(rows, found)
    # Both sides grow with the documents, so they are always merged.
    losing = losing.join(found.hint("merge"), "doc_id", "left")
    whole = whole.withColumn(runs, F.lit(None).cast(found.schema[runs].dataType))
    rows = losing.unionByName(whole).withColumn(lines, F.split("text", "\n"))
    # What lies between one run's end and the next run's start is kept.
    ends = F.concat(F.array(F.lit(0)), F.col(runs)["end"])
    firsts = F.concat(F.col(runs)["first"], F.array(F.size(lines)))
    gaps = F.transform(F.arrays_zip(ends.alias("end"), firsts.alias("first")), lambda g: F.slice(lines, g["end"] + 1, g["first"] - g["end"]))
    rows = rows.withColumn(kept, F.when(F.col(runs).isNull(), F.col(lines)).otherwise(F.flatten(gaps)))
    text = F.when(F.col(runs).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long")
    deleted = F.when(F.col(runs).isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long")
    others = [text if c == "text" else F.col(c) for c in documents.drop("n_lines", "n_deleted").columns]
    return rows.select(*others, count.alias("n_lines"), deleted.alias("n_deleted"))
