"""Licence texts and notices, found by the digest of their canonical form.

A text is brought into a form in which harmless differences vanish: case,
punctuation, white space, copyright lines and equivalent spellings.  The digest
of the whole canonical text is then looked up among those of known licences by a
hash join.  Lines that name a licence, and phrases of standard notices wherever
their lines break, are looked up the same way among known notices.  Everything runs as built-in column functions and joins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabline.llm.license_texts import NAMES, NOTICES, PASSAGES, SPELLINGS, TEXTS, TITLES, long_texts
from fabline.session import materialize

COPYRIGHT_LINE = r"(?im)^[ \t\x0B\f#*/;-]*+(?:copyright\b(?!\s+(?:holder|notice|owner))|\(c\)|©|all rights reserved\b).*$"
NAMES_A_LICENSE = r"(?i)licen[cs]e|spdx|\bcc[ -](?:by|0)"
#: The phrases of standard notices with any signs and line breaks between their words.  Longer ones come first.
PASSAGE = r"(?i)\b(?:" + "|".join(
    r"[^\p{L}\p{N}]+".join(re.findall(r"\w+", phrase)).replace("License", "Licen[cs]e")
    for _, phrase in sorted(PASSAGES, key=lambda p: -len(p[1]))) + r")\b"


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, in lower case, with one spelling and single blanks for other signs."""
    out = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    for one, other in SPELLINGS.items():
        out = F.replace(out, F.lit(one), F.lit(other))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession, more: dict[str, str] | None = None) -> DataFrame:
    """Digests of whole licences and notices: license_id, digest.  ``more`` adds texts by identifier."""
    texts = [*TEXTS.items(), *(more or {}).items()]
    titles = lambda k: [f"{the}{name}" for name in [*NAMES.get(k, []), *TITLES.get(k, [])] for the in ("", "The ")]
    rows = [(k, t) for k, text in texts for t in (text, *[f"{title}\n{text}" for title in titles(k)])]
    rows += [*long_texts(), *PASSAGES]
    rows += [(k, notice.format(name)) for k, names in NAMES.items() for name in names for notice in NOTICES]
    return (spark.createDataFrame(rows, "license_id string, text string").select("license_id", digest(F.col("text")).alias("digest"))
            .groupBy("digest").agg(F.min("license_id").alias("license_id")))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of every document: ``key``, text_license, notice_licenses.

    ``text_license`` is the licence that the whole text is, else null;
    ``notice_licenses`` are those that single lines or standard notices grant, sorted and distinct.  A
    null or empty text has none; repeated rows are scanned each; other columns are
    ignored.  ``known`` has digest and license_id and defaults to published texts.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.when(whole.rlike(NAMES_A_LICENSE), F.array_distinct(F.transform(F.concat(
        F.filter(F.split(whole, r"[\r\n]+"), lambda x: x.rlike(NAMES_A_LICENSE)),
        F.regexp_extract_all(whole, F.lit(PASSAGE), 0)), digest)))
    scanned = materialize(docs.select(
        F.col(key).alias("key"), F.monotonically_increasing_id().alias("row_id"), digest(whole).alias("digest"),
        F.coalesce(lines, F.array().cast("array<string>")).alias("lines")), "license-digests")
    notices = (scanned.select("row_id", F.explode("lines").alias("digest")).join(known, "digest")
               .groupBy("row_id").agg(F.array_sort(F.collect_set("license_id")).alias("notice_licenses")))
    return (scanned.join(known, "digest", "left").join(notices, "row_id", "left")
            .select(F.col("key").alias(key), F.col("license_id").alias("text_license"),
                    F.coalesce("notice_licenses", F.array().cast("array<string>")).alias("notice_licenses")))
