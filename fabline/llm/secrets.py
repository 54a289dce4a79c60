"""Secrets in texts, found by pattern and by parts that belong together.

Three patterns are certain enough alone: assignments to names such as password
or token, access key identifiers, and long hexadecimal runs.  Weaker parts (a
user name, a 40-character key, the address of a service) are common in clean
text; they are reported only when a complementary part stands in the same scope,
found by an interval join over the parts' places.

Everything runs as built-in column functions and joins.  Places are code points;
ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabline.llm.quality_rules import let
from fabline.session import materialize

NAMED = r"""["']?\x20*[:=]\x20*["']?"""
#: Certain kinds in the order in which equal starts are listed: pattern, group to measure, its least length.
STRONG = {
    "assign": (rf"(?i)(password|passwd|secret|token|api_?key){NAMED}([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Parts that count only together: kind, role, pattern.
WEAK = {
    "login": ("identifier", rf"(?i)\b(?:user(?:name)?|login|client_?id|access_?key(?:_?id)?){NAMED}[a-z0-9_.@-]{{3,}}"),
    "key": ("secret", r"(?<![A-Za-z0-9+/])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])"
                      r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    "phrase": ("secret", rf"""(?i)\b(?:pwd|pass|passphrase|private_?key){NAMED}[^\s"']{{6,}}"""),
    "endpoint": ("endpoint", r"""(?i)\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+"""
                             rf"|\b(?:host|server|endpoint){NAMED}[a-z0-9][a-z0-9.-]{{3,}}"),
}
ROLE_OF_STRONG = {"assign": "secret", "access": "identifier", "hex": "secret"}
ORDER = [*STRONG, *WEAK]
SPAN = "array<struct<start:int,rank:int,end:int>>"
#: Code points within which parts belong together.
SCOPE = 200


def found_spans(text: Column, rank: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end); those with a short ``group`` are left out.

    Matches and the text between them alternate, so running sums of their lengths give the places.
    """
    lengths = lambda parts: F.transform(parts, F.length)
    matches = F.arrays_zip(
        lengths(F.split(text, pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), 0)).alias("whole"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), group)).alias("part"))
    none = F.array().cast(SPAN)

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["whole"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["part"] >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(matches, first, add, lambda s: s["spans"])).otherwise(none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    names = F.array(*[F.lit(k) for k in ORDER])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts near a complementary one: row_id, start, rank, end.

    ``parts`` has row_id, start, rank, end.  A secret needs an identifier or an
    endpoint in its scope; the others need a secret.  Parts meet in buckets as wide
    as the scope, in all that they reach, so a text with many parts is not compared
    part by part, and a semi join keeps each part once however many partners it has.
    """
    roles = [*ROLE_OF_STRONG.values(), *[role for role, _ in WEAK.values()]]
    parts = parts.withColumn("secret", F.get(F.array(*[F.lit(r == "secret") for r in roles]), F.col("rank")))
    weak = parts.where(F.col("rank") >= len(STRONG)).withColumn("bucket", F.explode(
        F.sequence((F.col("start") / scope).cast("int") - 1, (F.col("end") / scope).cast("int") + 1))).alias("w")
    partners = parts.withColumn("bucket", F.explode(
        F.sequence((F.col("start") / scope).cast("int"), (F.col("end") / scope).cast("int")))).alias("p")
    near = ((F.col("w.row_id") == F.col("p.row_id")) & (F.col("w.bucket") == F.col("p.bucket"))
            & (F.col("w.secret") != F.col("p.secret"))
            & (F.col("p.start") <= F.col("w.end") + scope) & (F.col("w.start") <= F.col("p.end") + scope))
    return weak.join(partners, near, "left_semi").select("row_id", "start", "rank", "end").distinct()


def find_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row with ``strong`` and ``spans``: sorted arrays of (start, rank, end).

    ``rank`` is the place of a span's kind in ``ORDER``.  A null text has no spans;
    repeated rows are searched each.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    strong = F.concat(*[found_spans(whole, ORDER.index(k), *how) for k, how in STRONG.items()])
    weak = F.concat(*[found_spans(whole, ORDER.index(k), p) for k, (_, p) in WEAK.items()])
    found = materialize(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.monotonically_increasing_id().alias("row_id"),
        F.array_sort(strong).alias("strong"), weak.alias("weak")), "secret-spans")
    parts = (found.where((F.size("weak") > 0) & (F.size("weak") + F.size("strong") > 1))
             .select("row_id", F.explode(F.concat("weak", "strong")).alias("s")).select("row_id", "s.*"))
    linked = (linked_parts(parts).groupBy("row_id")
              .agg(F.collect_list(F.struct("start", "rank", "end")).alias("linked")))
    both = F.array_sort(F.concat("strong", F.coalesce(F.col("linked"), F.array().cast(SPAN))))
    return found.join(linked, "row_id", "left").select("row.*", "strong", both.alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: number of spans of each certain kind, digest of these spans, and all spans as text."""
    found = find_secrets(docs, ["doc_id"])
    count = lambda kind: F.size(F.filter("strong", lambda s: s["rank"] == ORDER.index(kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in STRONG],
                        F.sha2(listed(F.col("strong")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; touching spans share one mark."""
    found = find_secrets(docs, docs.columns)
    text = F.col("text")

    def cut(state: Column, s: Column) -> Column:
        new = F.concat(F.when(s["start"] > state["at"], F.substring(text, state["at"] + 1, s["start"] - state["at"])).otherwise(""),
                       F.when((s["start"] > state["at"]) | (s["start"] == 0), F.lit(mark)).otherwise(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["parts"], F.array(new)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("spans", start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(text)).select(*[F.col(f"`{c}`") for c in docs.columns])
