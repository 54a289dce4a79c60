"""Quality rules whose limits follow the corpus.

Each document gets simple counts, all from built-in column functions: words,
signs, repeated lines, words in repeated phrases.  Documents that are too short
or mostly repeat themselves fail a fixed base rule.  For the other measures no
cutoff is fixed.  A quantile sketch per language and source summarises each
measure; sketches merge, so those of a language add up from its sources and one
task never sees a source's rows together.  A document is rejected when a measure
lies far outside what is usual for its group, in units of the group's own spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Measure: (spreads above the median that are still usual, least spread).
LIMITS = {
    "symbols_per_word": (8.0, 0.01),
    "duplicate_line_share": (8.0, 0.06),
    "repeated_word_share": (8.0, 0.05),
    "chars_per_word": (8.0, 0.15),
}
#: Documents that a group needs for limits of its own; smaller ones use their language's.
LEAST_GROUP = 200


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_phrase_words(words: Column, n: int = 3) -> Column:
    """Words that lie in an ``n``-word window found twice or more, first occurrences included."""
    starts = F.sequence(F.lit(0), F.size(words) - n)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(ordered, lambda s: F.transform(
            F.filter(s, lambda x, j: (x["h"] == F.get(s, j + 1)["h"]) | (x["h"] == F.get(s, j - 1)["h"])),
            lambda x: x["i"]))
        start = F.struct(F.lit(-n).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(F.array_sort(places), start, lambda a, p: F.struct(
            p.alias("last"), (a["total"] + F.least(F.lit(n), p - a["last"])).alias("total")), lambda a: a["total"])

    return F.when(F.size(words) <= n, 0).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts of every whole text; a null text has no words.

    n_words, word_chars (code points in words), n_symbols (signs of tables, markup
    and spam), n_dup_lines (lines with a word that equal an earlier one) and
    n_repeat_words (words in three-word windows found twice or more).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    with_words = docs.withColumn("_words", F.regexp_extract_all(whole, F.lit(WORD), 0)).withColumn("_lines", lines)
    return with_words.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        repeated_phrase_words(F.col("_words")).cast("long").alias("n_repeat_words"))


def measures(counts: DataFrame) -> DataFrame:
    """Adds the measures of ``LIMITS`` to counted documents; without words they are 0."""
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return (counts.withColumn("symbols_per_word", per("n_symbols", "n_words"))
            .withColumn("duplicate_line_share", per("n_dup_lines", "n_lines"))
            .withColumn("repeated_word_share", per("n_repeat_words", "n_words"))
            .withColumn("chars_per_word", per("word_chars", "n_words")))


def group_limits(measured: DataFrame, least_group: int = LEAST_GROUP) -> DataFrame:
    """Lower and upper limit of each measure per (lang, source), from merged quantile sketches.

    A group with fewer than ``least_group`` documents takes the limits of its
    language, and a small language those of all documents.
    """
    sketches = materialize(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in LIMITS]), "quality-sketches")

    merge = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in LIMITS]]
    languages = sketches.groupBy("lang").agg(*merge)
    every = sketches.agg(*merge).first()             # one row: a sketch of a few kB per measure
    s, l = sketches.alias("s"), languages.alias("l")
    wide = s.join(l, F.col("s.lang").eqNullSafe(F.col("l.lang")))
    limits = []
    for m, (spreads, least) in LIMITS.items():
        sketch = (F.when(F.col("s.n") >= least_group, F.col(f"s.{m}"))
                  .when(F.col("l.n") >= least_group, F.col(f"l.{m}")).otherwise(F.lit(every[m])))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        room = spreads * F.greatest(high - low, F.lit(least))
        limits += [(middle - room).alias(f"{m}_low"), (middle + room).alias(f"{m}_high")]
    return wide.select("s.lang", "s.source", *limits)


def judge(docs: DataFrame, keep: list[str], least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Verdict on every document: ``row`` (a struct of the ``keep`` columns), counts, base_failed, kept, measures.

    ``base_failed`` holds for fewer than ``least_words`` words or more than
    ``most_repeated`` of them in repeated phrases.  ``kept`` is false for those and
    for documents beyond a limit of their group.  Null languages and sources are
    groups like any other; repeated rows are judged each; other columns, also such
    with the names of counts, do no harm.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    counted = measures(text_counts(docs.select(row, "lang", "source", "text")).drop("text"))
    base = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = materialize(counted.withColumn("base_failed", base), "quality-counts")
    limits = group_limits(counted.where(~F.col("base_failed")))
    c, g = counted.alias("c"), limits.alias("g")
    usual = F.lit(True)
    for m in LIMITS:
        usual &= F.col(f"c.{m}").between(F.col(f"g.{m}_low"), F.col(f"g.{m}_high"))
    return (c.join(g, F.col("c.lang").eqNullSafe(F.col("g.lang")) & F.col("c.source").eqNullSafe(F.col("g.source")), "left")
            .select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"), *LIMITS))


def rule_report(docs: DataFrame) -> DataFrame:
    """Counts, measures and verdict of every document by doc_id."""
    return judge(docs, ["doc_id"]).select("row.doc_id", "*").drop("row")


def keep_usual(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules."""
    return judge(docs, docs.columns).where("kept").select("row.*")
