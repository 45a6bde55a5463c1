"""Rules for text quality: limits on single documents and lines that a host repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.components import save

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is a host's boilerplate in over this many of its distinct texts, however many the host has.
LINE_TEXTS = 20
# A document needs this share of its characters to stay without such lines.
MIN_OWN_SHARE = 0.2

# The words of column ``text``.
WORDS_SQL = r"""
    if(btrim(text, ' \t\n\u000b\u000c\r') = '', array(),
       split(btrim(text, ' \t\n\u000b\u000c\r'), '[\\x20\\x09-\\x0D]+'))"""

# Words in three-word runs that a text holds twice or more. ``transform(array(x), v -> ...)[0]``
# computes x once and names it v. Runs are hashed; only texts in which hashes repeat sort them,
# to find the repeated starts. Each start then adds the words past the end of the run before it.
COUNTS_SQL = f"""
transform(array({WORDS_SQL}), w -> struct(
  cast(size(w) as bigint) as n_words,
  transform(array(if(size(w) < 3, array(),
                     transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])))), runs ->
    if(size(array_distinct(runs)) = size(runs), 0L,
       aggregate(
         transform(array(sort_array(transform(runs, (h, i) -> struct(h, i)))), s ->
           sort_array(transform(
             filter(transform(s, (x, k) -> struct(x.i as i,
                      x.h = get(s, k - 1).h or x.h = get(s, k + 1).h as again)), x -> x.again),
             x -> x.i)))[0],
         struct(0 as upto, 0L as n),
         (a, p) -> struct(p + 3 as upto, a.n + p + 3 - greatest(a.upto, p) as n),
         a -> a.n)))[0] as n_repeat_words))[0]"""


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """Code points in words, and symbols."""
    return {
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    }


def _trimmed(line: Column) -> Column:
    return F.btrim(F.lower(line), F.lit(BLANKS))


def _held_lines(docs: DataFrame) -> DataFrame:
    """``(host, text_key, line, size)``: the hashes and lengths of the distinct lines of each distinct text."""
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: F.struct(
        F.xxhash64(_trimmed(line)).alias("line"), F.length(_trimmed(line)).alias("size"))))
    return docs.select("host", F.xxhash64("text").alias("text_key"), F.inline(lines)).where("size > 0").groupBy(
        "host", "text_key", "line", "size").agg(F.lit(1).alias("one")).drop("one")


def common_lines(held: DataFrame) -> DataFrame:
    """``(host, line)`` of the lines above the limit."""
    return held.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > LINE_TEXTS).select("host", "line")


def remove_common_lines(docs: DataFrame) -> DataFrame:
    """``docs (text, source)`` without the lines that their host repeats in many documents.

    Lines are compared by hash after trimming and lower-casing, and counted in
    distinct texts, so copies of a document don't make its lines boilerplate.
    All rows and columns stay, and so do texts without such a line and null texts.
    """
    host, text = F.coalesce(docs["source"], F.lit("")).alias("host"), F.coalesce(docs["text"], F.lit("")).alias("text")
    held = _held_lines(docs.select(host, text))
    # Saved, so that both sides of the last join are plain shuffles and Spark can split a text with many copies.
    marked = save(held.join(common_lines(held), ["host", "line"], "left_semi").groupBy("host", "text_key").agg(
        F.collect_set("line").alias("common")))  # no more than the text has lines
    rows = docs.select(host, F.xxhash64(text).alias("text_key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("common", F.xxhash64(_trimmed(line)))), "\n")
    return rows.join(marked, ["host", "text_key"], "left").select(*[
        F.when(F.col("common").isNull(), F.col("row.text")).otherwise(kept).alias(c) if c == "text" else F.col("row")[c].alias(c)
        for c in docs.columns])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures, verdict and cleaned text for each row of ``docs (doc_id, text, source)``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, text``. ``base_failed``: under 50 words, or
    more than half of them in repeated three-word runs. ``text`` is without the
    lines that its host (``source``) repeats in many documents; ``kept`` also needs
    a fifth of the characters in words to stay there. The measures are of the whole
    text. Null text counts as empty and null hosts as one host; repeated rows stay,
    and other columns are ignored.
    """
    rows = docs.select(docs["doc_id"].alias("doc_id"), docs["source"].alias("source"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))
    measured = rows.select("*", F.expr(COUNTS_SQL).alias("counts"), repeated_lines(F.col("text")).alias("n_dup_lines"),
                           *[c.alias(n) for n, c in text_measures(F.col("text")).items()]).select("*", "counts.*").drop("counts")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    own = text_measures(F.col("text"))["word_chars"]
    return remove_common_lines(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (own >= MIN_OWN_SHARE * F.col("word_chars"))).alias("kept"), "text")
