"""Find credentials in texts through a trigram index, and mask them.

Every rule is a regular expression. From each one a Boolean query over trigrams
is derived: the alternatives of the expression, each with the trigrams that any
match must contain. Every document gets its entries of the trigram index for the
trigrams that some rule asks for, stored as flags beside the document, so
intersecting the postings needs no shuffle. Only documents that satisfy a rule's
query are searched with its expression; a rule without mandatory trigrams, such
as long hexadecimal keys, searches them all.

Spans are ``kind:start:end`` in code points, end exclusive. A NULL text counts as
empty and has no spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as tokens
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.llm.columns import let, read_table

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """An expression and the shortest length that one of its groups must have to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, least=8),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
# Published token formats with a fixed prefix.
PREFIX_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + PREFIX_RULES


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of an expression, each as the lower-case trigrams that its matches contain."""
    def extend(heads: list[tuple[str, ...]], tails: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        # Runs of literal text; the last run of a head continues in the first of a tail.
        return [(*h[:-1], h[-1] + t[0], *t[1:]) for h in heads for t in tails]

    def runs(items) -> list[tuple[str, ...]]:
        found = [("",)]
        for kind, value in items:
            if kind is tokens.LITERAL:
                found = extend(found, [(chr(value).lower(),)])
            elif kind is tokens.SUBPATTERN:
                found = extend(found, runs(value[-1]))
            elif kind is tokens.BRANCH:
                found = extend(found, [run for branch in value[1] for run in runs(branch)])
            elif kind is tokens.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] is tokens.LITERAL:
                found = extend(found, [("",), *runs(value[2])])
            elif kind not in (tokens.ASSERT, tokens.ASSERT_NOT, tokens.AT):
                found = extend(found, [("", "")])
        return found

    return [{run[i:i + 3] for run in option for i in range(len(run) - 2)} for option in runs(regex.parse(pattern))]


def _spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Spans of the leftmost non-overlapping matches, without those that are too short.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    expression = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    lengths = F.transform(F.regexp_extract_all(text, expression, 0), lambda m: F.char_length(m))
    kept = F.transform(F.regexp_extract_all(text, expression, rule.group), lambda g: F.char_length(g) >= rule.least)
    steps = F.arrays_zip(F.transform(gaps, lambda g: F.char_length(g)).alias("gap"), lengths.alias("length"), kept.alias("kept"))
    none = F.array().cast("array<struct<start:int,place:int,end:int>>")
    found = F.aggregate(
        F.filter(steps, lambda s: s["length"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + s["length"]).alias("at"),
            F.when(s["kept"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + s["gap"]).alias("start"), F.lit(place).alias("place"),
                (acc["at"] + s["gap"] + s["length"]).alias("end"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All spans of a text as structs (start, place of the rule, end), in that order."""
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    vocabulary = sorted({t for query in queries.values() for option in query for t in option})
    place = {t: i for i, t in enumerate(vocabulary)}

    def candidates(postings: Column) -> Column:
        found = []
        for i, rule in enumerate(rules):
            spans = _spans(text, rule, i)
            if all(queries[rule]):
                wanted = reduce(or_, [reduce(and_, [F.get(postings, F.lit(place[t])) for t in sorted(option)])
                                      for option in queries[rule]])
                spans = F.when(wanted, spans).otherwise(F.array().cast("array<struct<start:int,place:int,end:int>>"))
            found.append(spans)
        return F.sort_array(F.concat(*found))

    return let(F.lower(text), lambda low: let(F.array(*[F.contains(low, F.lit(t)) for t in vocabulary]), candidates))


def _listed(spans: Column, rules: tuple[SecretRule, ...]) -> Column:
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["place"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = PREFIX_RULES) -> DataFrame:
    """Counts and spans per document, for the base rules and the given further ones."""
    every = BASE_RULES + rules
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["place"] < len(BASE_RULES))
    places = F.transform(spans, lambda s: s["place"])
    counts = [(F.size(places) - F.size(F.array_remove(places, i))).cast("long").alias(f"n_{rule.kind}")
              for i, rule in enumerate(BASE_RULES)]
    return (docs.select("doc_id", let(F.coalesce("text", F.lit("")), lambda t: secret_spans(t, every)).alias("spans"))
            .select("doc_id", *counts, F.sha2(_listed(base, every), 256).alias("base_sha256"),
                    _listed(spans, every).alias("spans")))


def mask_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; other columns as they are."""
    def masked(text: Column, spans: Column) -> Column:
        return F.aggregate(
            spans,
            F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
            lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
                    s["end"].alias("at"),
                    F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(MASK)).alias("out"))),
            lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.char_length(text))))

    text = F.col("text")
    return docs.withColumn("text", F.when(text.isNull(), text).otherwise(let(
        secret_spans(text, rules), lambda spans: F.when(F.size(spans) == 0, text).otherwise(masked(text, spans)))))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document of a data folder."""
    return find_secrets(read_table(spark, base_dir, "documents"))
