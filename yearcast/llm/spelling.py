"""Spelling variants: words one edit apart, found in the sorted rotations of all words.

A word with an end mark has as many rotations as characters.  Turning the word until one character comes last puts
everything around that character in front, so words that differ only there share all but the last character of a
rotation, and the word that lacks the character is the shared part itself.  Replaced, added and missing characters
all become words that stand together once rotations are sorted by that shared part.  Such a range has
one word for each letter of the alphabet at most, plus the one without, whatever the number of words.

A range tells each of its words how many neighbours it adds and which of them is the most frequent, so pairs
of neighbours are never written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearcast.llm.columns import ascii_lower
from yearcast.llm.storage import saved

END = "\0"


def document_words(docs: DataFrame, min_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, word)``: every run of at least ``min_length`` Latin letters of every text, A-Z in lower case.

    Null and empty texts have none.
    """
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """``(around, word, n, lacks, adds)``: the rotations of ``(word, n)`` by what they share with near words.

    ``lacks`` marks the word that consists of the shared part alone.  In a run of equal letters, leaving out any one
    gives the same word, so ``adds`` marks the first of them only.
    """
    marked = F.concat("word", F.lit(END))
    turned = lambda k: F.concat(F.substring(marked, k + 1, F.length(marked)), F.substring(marked, F.lit(1), k))
    letter = lambda k: F.substring("word", k, F.lit(1))
    whole = F.transform(F.sequence(F.lit(0), F.length("word")), lambda k: F.struct(turned(k).alias("around"), F.lit(True).alias("lacks"), F.lit(False).alias("adds")))
    without = F.transform(F.sequence(F.lit(1), F.length("word")), lambda k: F.struct(
        F.concat(F.substring(marked, k + 1, F.length(marked)), F.substring(marked, F.lit(1), k - 1)).alias("around"), F.lit(False).alias("lacks"), ((k == 1) | (letter(k) != letter(k - 1))).alias("adds")))
    return words.where(F.length("word") > 0).select("word", "n", F.inline(F.concat(whole, without)))


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, near)`` of every word of ``(word, n)`` that has neighbours: their number, and the most
    frequent one as a struct of n and word, ties to the smallest word."""
    ranges = rotations(words).repartitionByRange("around")
    rank = Window.partitionBy("around").orderBy(F.desc("n"), "word")
    whole = rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    this = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    scanned = ranges.select(
        "word", "lacks", "adds", F.row_number().over(rank).alias("rank"),
        F.first(this).over(whole).alias("first"), F.nth_value(this, 2).over(whole).alias("second"),
        F.count_if(~F.col("lacks")).over(whole).alias("others"), F.count_if("lacks").over(whole).alias("shorter"), F.count_if("adds").over(whole).alias("longer"))
    near = F.when(F.col("lacks"), F.col("longer")).otherwise(F.col("others") - 1 + F.when(F.col("adds"), F.col("shorter")).otherwise(0))
    found = scanned.where("second is not null").select("word", near.alias("near"), F.when(F.col("rank") == 1, F.col("second")).otherwise(F.col("first")).alias("best"))
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return best.select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("near"))


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word that occurs at least ``min_count`` times in ``word``.

    Two words are near if one inserted, deleted or replaced character turns one into the other.  A word's ``form`` is its
    most frequent near word (the smallest of several), if that is at least ``factor`` times as frequent as the word itself;
    else null.  ``root`` is where following the forms ends: the word itself if it has none.  Null words and words of
    fewer than ``min_length`` characters are left out.  No words give an empty result; other columns are ignored.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    counted = saved(counted, "counted-words")
    is_form = F.col("near.n") >= factor * F.col("n")
    judged = counted.join(neighbours(counted), "word", "left").select(
        "word", F.when(is_form, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near.n")).alias("form_n"))
    judged = saved(judged, "near-words")
    return judged.join(_roots(judged.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` with each root followed to the last.  Every round doubles the steps behind a root, and
    frequencies grow by ``factor`` at each step, so a few rounds suffice."""
    while True:
        forms = saved(forms, "word-roots")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
