"""Secrets in every version of every file, scanned once for each distinct content.

A ledger keeps the spans found in each blob, named by the SHA-256 of its text,
under each version of the rules. A run scans only blobs that the ledger lacks
under the current version and joins the spans back to every row that holds them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.sources.stored_tables import StoredTable

# A private key from its BEGIN line through its END line. If the END line is missing, the key
# ends with its headers and base64 lines, of which only the last may be short.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_GAP = r"""[\s"'+,;>#*|\\]*+"""
_KEY_LAST = r"""[A-Za-z0-9+/=]++(?=["'\\,;\x20\t\r]*+(?:\n|\z))"""
PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END {_KEY_LABEL}"
    rf"|(?:{_KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\n\\]*+)*+"
    rf"(?:(?:{_KEY_GAP}[A-Za-z0-9+/=]{{20,}}+)++(?:{_KEY_GAP}{_KEY_LAST})?|\s*?\n\s*+{_KEY_LAST})?)")

# (kind, pattern, group to measure, characters it needs), in the order that ties take.
# Matches are leftmost and non-overlapping for each kind; too short ones are then dropped.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", PRIVATE_KEY, 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def rule_version(rules=RULES) -> str:
    """Name of a rule set: any change to a rule gives another version."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def rule_spans(text: Column, rank: int, rule: tuple[str, str, int, int]) -> Column:
    """Spans of one rule in code points, from the lengths of its matches and of the text between them."""
    kind, pattern, group, least = rule
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x))
    measured = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.length(x))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(seen: Column, match: Column) -> Column:
        start = seen["at"] + match["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        (start + match["size"]).alias("end"))
        return F.struct((start + match["size"]).alias("at"), F.when(
            match["measured"] >= least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    matches = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(sizes)).alias("gap"), sizes.alias("size"), measured.alias("measured"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(matches, empty, step, lambda seen: seen["spans"])) \
        .otherwise(F.array().cast(SPANS))


def scan_blobs(blobs: DataFrame, rules=RULES) -> DataFrame:
    """``blob, spans`` for ``blobs (blob, text)``, spans in order of start, then rule."""
    found = [rule_spans(F.col("text"), rank, rule) for rank, rule in enumerate(rules)]
    return blobs.select("blob", F.sort_array(F.concat(*found)).alias("spans"))


def open_ledger(spark, path: str) -> StoredTable:
    """The ledger kept in folder ``path``, created if there is none."""
    return StoredTable(spark, path, spark.createDataFrame(
        [], f"blob string, rule_version string, spans {SPANS}").schema)


def find_secrets(docs: DataFrame, ledger: StoredTable, rules=RULES) -> DataFrame:
    """Rows of ``docs`` as struct ``row``, with the array ``spans`` of secrets in column ``text``.

    Distinct texts that the ledger lacks under this version of the rules are
    scanned and added to it. Null text counts as empty; repeated rows stay, and
    any other columns are carried along in ``row``. Each span has ``start`` and
    ``end`` (code points, end exclusive), ``kind`` and the rule's ``rank``.
    """
    version = rule_version(rules)
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.sha2(text, 256).alias("blob"))
    known = ledger.read().where(F.col("rule_version") == version)
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    unseen = blobs.join(known.select("blob"), "blob", "left_anti")
    ledger.append(scan_blobs(unseen, rules).withColumn("rule_version", F.lit(version)))
    # Most blobs hold nothing: only findings are joined back.
    found = ledger.read().where((F.col("rule_version") == version) & (F.size("spans") > 0)).select("blob", "spans")
    return rows.join(found.dropDuplicates(["blob"]), "blob", "left").select(
        "row", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, ledger: StoredTable, rules=RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``; all else is unchanged.

    Spans that overlap become one mask, named for the first. Null text stays null.
    """
    found = find_secrets(docs, ledger, rules)
    text = F.col("row.text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(seen: Column, span: Column) -> Column:
        past = F.greatest(seen["at"], span["end"])
        put = F.concat(seen["text"], F.substring(text, seen["at"] + 1, span["start"] - seen["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.struct(past.alias("at"), F.when(span["start"] >= seen["at"], put).otherwise(seen["text"]).alias("text"))

    masked = F.aggregate("spans", start, step, lambda seen: F.concat(seen["text"], F.substring(text, seen["at"] + 1, F.length(text))))
    kept = [F.when(F.size("spans") > 0, masked).otherwise(text).alias(c) if c == "text" else F.col("row")[c].alias(c)
            for c in docs.columns]
    return found.select(*kept)
