"""Find licence statements in whole texts by diagonal voting.

Every run of three words of a document is joined, by hash, to the places where
it stands in known phrases and notices.  Matches of one statement share the
difference between both places, their diagonal.  A phrase is found where all its
runs meet on one diagonal; a longer notice also where inserted or dropped words
spread them over neighbouring diagonals, if enough of it is there.  The words
found are then compared with the notice: those that tell its licence from similar
ones, such as the version number, must be among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN_WORDS = 3

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
"""Phrases that must stand word for word, and their labels."""

_GNU = {"gnu general": "gpl", "gnu lesser general": "lgpl", "gnu affero general": "agpl"}
_VERSION_3 = ("version 3", "v3", "{} version 3", "{} v3", "as published by the free software foundation either version 3", "as published by the free software foundation version 3")

NOTICES = {
    **{f"{name} public license {version.format(short)}": f"{short}-3" for name, short in _GNU.items() for version in _VERSION_3},
    "mozilla public license version 2 0": "mpl-2",
    "mozilla public license v 2 0": "mpl-2",
    "mozilla public license v2 0": "mpl-2",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution non commercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "licensed under the apache 2 0 license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
}
"""Notices that may be worded a little differently, at most 60 words each."""

TELLING = {
    "gpl-3": {"gnu", "3", "v3"},
    "lgpl-3": {"lesser", "3", "v3"},
    "agpl-3": {"affero", "3", "v3"},
    "mpl-2": {"mozilla", "2", "v2"},
    "apache-2": {"apache 2"},
    "cc-by-nc": {"noncommercial 4", "commercial 4"},
    "cc-by-nc-sa": {"noncommercial sharealike"},
    "cc-by-nc-nd": {"noncommercial noderivatives"},
}
"""Words, or pairs of them, that no other licence has there: a match must hold those of its notice."""

MIN_SCORE = 0.75
"""Part of a notice's runs that must be present."""

NEIGHBOURS = 3
"""Diagonals this close belong to one statement."""


def text_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z as a-z.

    Two other capitals would become ASCII letters in lower case; they are
    replaced by letters that do not.
    """
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.array_remove(F.split(F.lower(plain), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: Column) -> Column:
    """The hash of every run of three words, by its first word."""
    places = F.sequence(F.lit(0), F.size(words) - RUN_WORDS)
    hashed = F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) >= RUN_WORDS, hashed).otherwise(F.array().cast("array<bigint>"))


def _telling_places(statement: str, label: str) -> list[int]:
    """For each telling word or pair of a notice, the places of the runs that hold it, as bits."""
    words, found = statement.split(), []
    last = len(words) - RUN_WORDS
    for telling in TELLING.get(label, ()):
        size = len(telling.split())
        for i in range(len(words) - size + 1):
            if words[i : i + size] == telling.split():
                found.append(sum(1 << k for k in range(max(0, i + size - RUN_WORDS), min(i, last) + 1)))
    return found


def _has_telling_words(statement: Column, places: Column) -> Column:
    needed = {text: _telling_places(text, label) for text, label in NOTICES.items()}
    lacking = [(statement == text) & (places.bitwiseAND(F.lit(bits).cast("long")) == 0) for text, all_bits in needed.items() for bits in all_bits]
    return ~F.array_contains(F.array(*lacking), True)


def statement_runs(documents: DataFrame) -> DataFrame:
    """(run, statement, place, size, exact, label, template): a few hundred rows, whatever the input."""
    known = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for text, label in NOTICES.items()]
    rows = F.array(*[F.struct(F.lit(t).alias("statement"), F.lit(l).alias("label"), F.lit(e).alias("exact")) for t, l, e in known])
    table = documents.sparkSession.range(1).select(F.inline(rows)).withColumn("template", F.split("statement", " "))
    return table.select("*", (F.size("template") - RUN_WORDS + 1).alias("size"), F.posexplode(_runs(F.col("template"))).alias("place", "run"))


def _telling_words() -> Column:
    """The longest word of every run of the statements: a text without any has no match."""
    words = [text.split() for text in (*PHRASES, *NOTICES)]
    runs = [w[i : i + RUN_WORDS] for w in words for i in range(len(w) - RUN_WORDS + 1)]
    return F.array(*map(F.lit, sorted({max(run, key=len) for run in runs})))


def find_statements(documents: DataFrame) -> DataFrame:
    """(doc_id, label, exact, first_word, score) of every licence statement found.

    Rows without a ``doc_id`` are not scanned; repeated rows are one document.
    """
    statements = statement_runs(documents)
    known = [row["run"] for row in statements.select("run").distinct().collect()]
    texts = documents.where("doc_id is not null").select("doc_id", text_words(F.col("text")).alias("words"))
    hashed = F.when(F.arrays_overlap("words", _telling_words()), _runs(F.col("words")))
    placed = F.transform(hashed, lambda run, i: F.struct(run.alias("run"), i.alias("word")))
    # Only runs that a statement has leave the row, each with its own words.
    with_words = lambda x: F.struct(x["run"].alias("run"), x["word"].alias("word"), F.slice("words", x["word"] + 1, RUN_WORDS).alias("held"))
    runs = texts.select("doc_id", F.inline(F.transform(F.filter(placed, lambda x: x["run"].isin(known)), with_words)))
    found = runs.join(F.broadcast(statements), "run")
    same = F.col("held") == F.slice("template", F.col("place") + 1, RUN_WORDS)
    votes = found.where(same).select("doc_id", "statement", "label", "exact", "size", "place", (F.col("word") - F.col("place")).alias("diagonal"))
    # One bit per place of the statement, so that a repeated match votes once.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))
    statement = ["doc_id", "statement", "label", "exact", "size"]
    lines = votes.groupBy(*statement, "diagonal").agg(F.bit_or(bit).alias("places"))
    by_statement = Window.partitionBy("doc_id", "statement").orderBy("diagonal")
    far = F.col("diagonal") - F.lag("diagonal").over(by_statement) > F.when(F.col("exact"), 0).otherwise(NEIGHBOURS)
    lines = lines.withColumn("far", F.coalesce(far, F.lit(True)).cast("int")).withColumn("group", F.sum("far").over(by_statement))
    merged = lines.groupBy(*statement, "group").agg(F.bit_or("places").alias("places"), F.min("diagonal").alias("first_word"))
    score = (F.bit_count("places") / F.col("size")).alias("score")
    verified = (F.col("score") >= MIN_SCORE) & _has_telling_words(F.col("statement"), F.col("places"))
    scored = merged.select("*", score).where(F.when(F.col("exact"), F.col("score") == 1).otherwise(verified))
    return scored.select("doc_id", "label", "exact", "first_word", "score")


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence statements per document, one row per input row.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many phrases
    stand word for word, and where the first and last start; ``base_labels`` and
    ``labels``: the labels of those and of all statements, sorted, joined by
    commas, empty if none; ``score``: the best match, 0 if none.  A null text has
    no words.
    """
    exact = F.col("exact")
    joined = [F.array_join(F.array_sort(F.collect_set(c)), ",") for c in (F.when(exact, F.col("label")), F.col("label"))]
    found = find_statements(documents).groupBy("doc_id").agg(
        F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
        joined[0].alias("base_labels"),
        joined[1].alias("labels"),
        F.max("score").alias("score"),
    )
    counts = documents.select("doc_id", F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return counts.join(found, "doc_id", "left").fillna(none)
