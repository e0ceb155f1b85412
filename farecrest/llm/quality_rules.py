"""Rule-based quality filter that runs cheap, decisive rules first.

A document is kept when no rule rejects it. Rules are evaluated as a
short-circuit cascade: a sample gives each rule's cost and rejection rate, and
rules run in order of rejections per unit of cost, so most bad documents never
reach the expensive rules. The order changes the speed only, never the verdict.

NULL and empty texts have no words and are rejected. An empty table gives an
empty result. Other columns pass through :func:`keep_good_documents` untouched.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.llm.columns import covered, let, read_table, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def word_characters(tokens: Column) -> Column:
    """Code points inside words."""
    return F.char_length(F.array_join(tokens, ""))


def symbol_count(text: Column) -> Column:
    """Characters that mark tables, markup or junk rather than prose."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))


def filled_lines(text: Column) -> Column:
    """The lines that hold at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(filled_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(tokens: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash. Sorting the hashes puts equal windows
    side by side, so the cost is n log n also for very long texts.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)),
                           lambda i: F.xxhash64(*[F.element_at(w, i + k) for k in range(WINDOW)]))

    def inside_repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return let(placed, lambda p: covered(F.sort_array(F.transform(
            F.filter(p, lambda x, i: F.coalesce(x["hash"] == F.get(p, i - 1)["hash"], F.lit(False))
                     | F.coalesce(x["hash"] == F.get(p, i + 1)["hash"], F.lit(False))),
            lambda x: F.struct(x["start"].alias("start"), (x["start"] + WINDOW).alias("end"))))))

    def count(w: Column) -> Column:
        return F.when(F.size(w) < WINDOW, F.lit(0)).otherwise(let(
            windows(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
            .otherwise(inside_repeats(h))))

    return let(tokens, count)


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a document, from its text and its words."""

    name: str
    rejects: Callable[[Column, Column], Column]


# The two rules every document must pass, whatever else is configured.
BASE_RULES = (
    Rule("few_words", lambda text, w: F.size(w) < 10),
    Rule("repeated_passages", lambda text, w: 100 * repeated_words(w) > 20 * F.size(w)),
)
# Thresholds are far from those of ordinary prose in languages written with spaces.
PROSE_RULES = (
    Rule("many_symbols", lambda text, w: 10 * symbol_count(text) > F.size(w)),
    # One repeated line says nothing about a text of three, so a few must repeat.
    Rule("repeated_lines", lambda text, w: let(filled_lines(text), lambda lines: let(
        F.size(lines) - F.size(F.array_distinct(lines)), lambda again: (again >= 3) & (10 * again > 3 * F.size(lines))))),
    Rule("odd_word_length", lambda text, w: ~word_characters(w).between(2 * F.size(w), 25 * F.size(w))),
    Rule("shouting", lambda text, w: 2 * F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
         > word_characters(w)),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 500) -> list[Rule]:
    """Rules by rejections per second, measured on the first ``sample_rows`` documents.

    Only the verdicts of the sample reach the driver. Each rule runs twice and
    the second run counts, since the first one also compiles code. Without any
    document the given order stands.
    """
    def run(rule: Rule) -> tuple[float, int, int]:
        verdicts = docs.select(let(words(F.col("text")), lambda w: _rejects(rule, w)).alias("rejected"))
        verdicts.take(sample_rows)
        began = time.perf_counter()
        rows = verdicts.take(sample_rows)
        return time.perf_counter() - began, sum(r["rejected"] for r in rows), len(rows)

    measured = {rule.name: run(rule) for rule in rules}
    # Half a rejection more than seen: a rule without any in the sample still ranks by its cost.
    return sorted(rules, key=lambda r: -(measured[r.name][1] + 0.5) / max(measured[r.name][0], 1e-6)
                  if measured[r.name][2] else 0)


def _rejects(rule: Rule, tokens: Column) -> Column:
    return F.coalesce(rule.rejects(F.coalesce(F.col("text"), F.lit("")), tokens), F.lit(False))


def passes(rules: list[Rule], tokens: Column) -> Column:
    """True when no rule rejects; evaluation stops at the first one that does."""
    first, *rest = rules
    cascade = reduce(lambda c, r: c.when(_rejects(r, tokens), F.lit(False)), rest,
                     F.when(_rejects(first, tokens), F.lit(False)))
    return cascade.otherwise(F.lit(True))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PROSE_RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    ordered = order_rules(docs, rules)
    return docs.where(let(words(F.col("text")), lambda w: passes(ordered, w)))


def assess_documents(docs: DataFrame, rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """Text measures and verdict per document; one row for each row of ``docs``."""
    ordered = order_rules(docs, rules)
    text = F.coalesce(F.col("text"), F.lit(""))

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            word_characters(w).cast("long").alias("word_chars"),
            symbol_count(text).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            passes(ordered, w).alias("passes"))

    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    return (docs.select("doc_id", let(words(F.col("text")), measures).alias("m"))
            .select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("m.passes")).alias("kept")))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document of a data folder."""
    return assess_documents(read_table(spark, base_dir, "documents"))
