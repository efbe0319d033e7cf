"""The names of communes: which of them may be misspelt, and how they changed over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _shortened(text: Column) -> Column:
    """The text, and every text with one code point less."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    less = F.transform(places, lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.array_union(F.array(text), less)


def commune_name_matches(lines: DataFrame) -> DataFrame:
    """Pairs of commune names that one or two inserted, deleted or replaced characters turn into each other.

    Such names become equal when up to two characters are left out of each, so names meet by what is
    left of them and are never all compared with each other.
    """
    used = lines.where("nom_commune IS NOT NULL").groupBy("nom_commune", "code_commune").agg(F.count(F.lit(1)).alias("n"))
    names = used.groupBy("nom_commune").agg(F.sum("n").alias("lines"))
    left = F.array_distinct(F.flatten(F.transform(_shortened(F.col("nom_commune")), _shortened)))
    posted = names.withColumn("left", F.explode(left))
    a, b = posted.alias("a"), posted.alias("b")
    edits = F.levenshtein("a.nom_commune", "b.nom_commune", 2)
    met = a.join(b, (F.col("a.left") == F.col("b.left")) & (F.col("a.nom_commune") < F.col("b.nom_commune")) & edits.between(1, 2))
    pairs = met.select(
        F.col("a.nom_commune").alias("name_a"), F.col("b.nom_commune").alias("name_b"), edits.alias("edits"),
        F.col("a.lines").alias("lines_a"), F.col("b.lines").alias("lines_b"),
    ).distinct()
    of_a, of_b = (used.select(F.col("nom_commune").alias(f"name_{k}"), "code_commune") for k in "ab")
    common = pairs.select("name_a", "name_b").join(of_a, "name_a").join(of_b, ["name_b", "code_commune"])
    common = common.groupBy("name_a", "name_b").agg(F.countDistinct("code_commune").alias("shared"))
    return pairs.join(common, ["name_a", "name_b"], "left").select(*pairs.columns, F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared_communes"))


def name_versions(cleaned: DataFrame) -> DataFrame:
    """The name of each commune over time: rows of ``code_commune``, ``nom_commune``, ``valid_from`` and ``valid_to``.

    A year's name is its most frequent one (ties: the smallest, a missing name last). A version lasts until
    the first year with another name; the last one is open.
    """
    dated = cleaned.where("date_mutation IS NOT NULL")
    counts = dated.groupBy("code_commune", "year", "nom_commune").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n"), F.col("nom_commune").isNull(), "nom_commune")).alias("best")
    named = counts.groupBy("code_commune", "year").agg(best).select("code_commune", "year", "best.nom_commune")
    in_time = Window.partitionBy("code_commune").orderBy("year")
    new = F.row_number().over(in_time).eqNullSafe(1) | ~F.col("nom_commune").eqNullSafe(F.lag("nom_commune").over(in_time))
    starts = named.withColumn("new", new).where("new").withColumn("valid_from", F.make_date("year", F.lit(1), F.lit(1)))
    return starts.select("code_commune", "nom_commune", "valid_from", F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to"))


def key_to_versions(cleaned: DataFrame, versions: DataFrame) -> DataFrame:
    """Dated sales with the ``version_sk`` of their commune's name on the day; versions have no gaps, so each sale has one."""
    of = versions.select(F.col("code_commune").alias("of_commune"), "version_sk", "valid_from", "valid_to")
    day = F.col("date_mutation")
    valid = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    same = F.col("code_commune").eqNullSafe(F.col("of_commune"))
    return cleaned.where("date_mutation IS NOT NULL").join(of, same & valid).drop("of_commune", "valid_from", "valid_to")
