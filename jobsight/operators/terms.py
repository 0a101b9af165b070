"""Words that set the descriptions of one occupation apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERM = r"[\p{L}\p{Nd}+#]+"
"""Letters of any script, decimal digits, '+' and '#', so that 'C++' and 'C#' differ."""


def occupation_terms(cohort: DataFrame) -> DataFrame:
    """Postings per ``soc_code`` and term, their share, and its lift over all of ``cohort``.

    Distinct ``job_id``s are counted: repeated rows and later months add nothing.
    ``share`` is the part of the occupation's postings that has the term; ``lift``
    divides it by the same part of the whole cohort.

    The terms of a posting are merged before they are counted, so texts are shuffled
    once and single terms only as partial counts.
    """
    terms = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(TERM), F.lit(0)))
    found = F.struct("soc_code", F.coalesce(terms, F.array().cast("array<string>")).alias("terms"))
    merged = cohort.groupBy("job_id").agg(F.collect_set(found).alias("found"))

    codes = merged.select("found", F.explode(F.array_distinct("found.soc_code")).alias("soc_code"))
    own = F.filter("found", lambda x: x["soc_code"] == F.col("soc_code"))
    codes = codes.select("soc_code", F.array_distinct(F.flatten(own["terms"])).alias("terms"))
    of_code = cohort.groupBy("soc_code").agg(F.count_distinct("job_id").alias("of_code"))
    everyone = cohort.agg(F.count_distinct("job_id")).first()[0]

    def counted(rows: DataFrame, name: str, *by: str) -> DataFrame:
        return rows.select(*by, F.explode("terms").alias("term")).groupBy(*by, "term").agg(F.count(F.lit(1)).alias(name))

    overall = counted(merged.select(F.array_distinct(F.flatten("found.terms")).alias("terms")), "anywhere")
    share = F.col("postings") / F.col("of_code")
    joined = counted(codes, "postings", "soc_code").join(of_code, "soc_code").join(overall, "term")
    return joined.select("soc_code", "term", "postings", share.alias("share"), (share / (F.col("anywhere") / F.lit(everyone))).alias("lift"))
