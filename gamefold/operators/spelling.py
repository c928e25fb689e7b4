"""Match misspelled names to a list of known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Which part of a known form of n characters is segment i of k + 1, from 0.
_START, _END = "i * n div (k + 1)", "(i + 1) * n div (k + 1)"


def nearest_forms(forms: DataFrame, known: DataFrame) -> DataFrame:
    """The known form nearest to each of ``forms``: ``form``, ``nearest`` and ``distance``.

    Both tables hold distinct ``form`` and its ``numerals``.  Distance counts insertions,
    deletions and substitutions of one character.  It may reach a tenth of the longer
    form's length, and the numerals must be the same, so that a sequel is no misspelling.
    Ties go to the smallest form; forms with no match are left out.

    Of k + 1 segments of a known form, k changes leave one whole, and shifted by no more
    than the changes before and after it.  So forms meet in a join on such segments, and
    only those that share one are compared.
    """
    segments = (
        known.selectExpr("form as nearest", "numerals", "char_length(form) as n")
        .where("n >= 9")
        .selectExpr("*", "explode(sequence(greatest(1, n div 10), n div 9)) as k")
        .selectExpr("*", "explode(sequence(0, k)) as i")
        .selectExpr("nearest", "numerals", "n", "k", "i", f"substring(nearest, int({_START}) + 1, int({_END} - {_START})) as segment")
    )
    # Lengths that a match may have, as far as a known form has them.
    lengths = known.selectExpr("numerals", "char_length(form) as n").distinct()
    probes = (
        forms.selectExpr("form", "numerals", "char_length(form) as m")
        .where("m >= 9")
        .selectExpr("*", "explode(sequence(int(m - m div 10), int(10 * m div 9))) as n")
        .join(lengths, ["numerals", "n"], "left_semi")
        .selectExpr("*", "int(greatest(m, n) div 10) as k")
        .where("k >= 1")
        .selectExpr("*", "explode(sequence(0, k)) as i")
        .selectExpr("*", "greatest(-i, m - n - (k - i)) as low", "least(i, m - n + (k - i)) as high")
        .where("low <= high")
        .selectExpr("*", "explode(sequence(low, high)) as shift", f"int({_START}) as start", f"int({_END} - {_START}) as size")
        .where("start + shift >= 0 and start + shift + size <= m")
        .selectExpr("form", "numerals", "n", "k", "i", "substring(form, start + shift + 1, size) as segment")
    )
    met = probes.join(segments, ["numerals", "n", "k", "i", "segment"]).withColumn("distance", F.expr("levenshtein(form, nearest, k)"))
    best = met.where("distance >= 0").groupBy("form").agg(F.min(F.struct("distance", "nearest")).alias("best"))
    return best.select("form", "best.nearest", "best.distance")
