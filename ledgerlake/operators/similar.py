"""Texts that differ by a few characters, found without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column) -> Column:
    """Hashes of ``text`` and of all texts that one or two deleted characters leave."""
    places = F.sequence(F.lit(1), F.length(text))
    without = lambda t, i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
    one = lambda i: without(text, i)
    # Deleting place i first and then a place from i on gives each pair of places once.
    two = lambda i: F.transform(F.when(i < F.length(text), F.sequence(i, F.length(text) - 1)).otherwise(F.array().cast("array<int>")),
                                lambda j: F.xxhash64(without(one(i), j)))
    return F.when(F.length(text) == 0, F.array(F.xxhash64(text))).otherwise(F.array_distinct(F.flatten(F.array(
        F.array(F.xxhash64(text)), F.transform(places, lambda i: F.xxhash64(one(i))), F.flatten(F.transform(places, two))))))


def similar_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (``left``, ``right``, ``distance``) of texts at most two insertions, deletions or replacements apart.

    Each side is a DataFrame with one column of texts. Such texts have a
    shortened form in common, with at most two characters deleted on each side,
    so only texts that share one are compared. A text of n characters has about
    n * n / 2 of them; texts longer than all of the other side by more than two
    characters are left out first. The forms are many times larger than the
    texts, which Spark's size estimates don't show, so both sides are spread over
    all tasks and sorted, and neither is ever held whole.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.toDF("text").dropna().repartition(tasks, "text").distinct() for side in (left, right))
    least, most = right.agg(F.min(F.length("text")) - 2, F.max(F.length("text")) + 2).first()
    left = left.where(F.length("text").between(least, most))
    forms = lambda side, name: side.select(F.col("text").alias(name), F.explode(shortened(F.col("text"))).alias("form"))
    pairs = forms(left, "left").join(forms(right, "right").hint("merge"), "form").select("left", "right").distinct()
    return pairs.withColumn("distance", F.levenshtein("left", "right", 2)).where("distance >= 0")
