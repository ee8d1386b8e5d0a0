"""Join strings that a few edits turn into each other, without comparing all pairs.

Split the right string in two halves. With up to three edits in all, one half has
at most one. Two strings within one edit share a form: the string itself or the
string less one character. So each side lists the forms of its halves, an
equi-join finds the pairs that share one, and the exact distance decides. The left
string tries every place where the other's halves may end after the edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 3

# Hashes of a part and of the part less each of its characters.
_FORMS = """transform(sequence(0, length({part})),
    i -> xxhash64({side}, if(i = 0, {part}, concat(left({part}, i - 1), substring({part}, i + 1)))))"""


def _forms(parts: str, side: int) -> str:
    return f"flatten(transform({parts}, part -> {_FORMS.format(part='part', side=side)}))"


def _ends(text: str, low: str, high: str, cut: str) -> str:
    """The parts of ``text`` that ``cut`` (left or right) gives for each length from low to high."""
    return f"transform(sequence(greatest({low}, 0), least({high}, length({text}))), n -> {cut}({text}, n))"


def near_strings(left: DataFrame, right: DataFrame, max_edits: int = 2) -> DataFrame:
    """Distinct pairs (left_text, right_text, edits) with at most ``max_edits`` edits between them.

    An edit inserts, deletes or replaces one character. Both tables have a column ``text``; repeated
    strings are compared once, null is near nothing, equal strings have no edits.
    """
    if not 0 <= max_edits <= MOST_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MOST_EDITS}, not {max_edits}")
    k = max_edits
    heads = _ends("text", f"(length(text) - {k}) div 2 - 1", f"(length(text) + {k}) div 2 + 1", "left")
    tails = _ends("text", f"(length(text) - {k} + 1) div 2 - 1", f"(length(text) + {k} + 1) div 2 + 1", "right")
    halves = ("array(left(text, cast(length(text) div 2 as int)))",
              "array(right(text, cast(length(text) - length(text) div 2 as int)))")

    def forms(texts: DataFrame, name: str, first: str, second: str) -> DataFrame:
        every = F.expr(f"array_distinct(concat({_forms(first, 0)}, {_forms(second, 1)}))")
        # A short list of texts makes a long one of forms, so the texts are dealt over all partitions first.
        dealt = texts.select("text").where("text is not null").repartition(partitions, "text").distinct()
        return dealt.select(F.col("text").alias(name), F.explode(every).alias("form"))

    # The planner takes the forms to be as small as their texts; only the hint keeps it from a broadcast of all of them.
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = forms(left, "left_text", heads, tails).hint("merge").join(forms(right, "right_text", *halves), "form")
    near = pairs.where(F.abs(F.length("left_text") - F.length("right_text")) <= k).select("left_text", "right_text").distinct()
    return near.withColumn("edits", F.levenshtein("left_text", "right_text", k).cast("bigint")).where("edits >= 0")
