"""Ad hoc queries over the registered curated table, capped results, result typing,
and screening of a query log.

Ad hoc SELECTs run through ``spark.sql`` over the view of the curated table, so
Catalyst plans them like any other query. Screening is an audit label for
statements in a log table, computed with regular expressions inside Spark; it
is not access control.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farecrest.contract import CURATED_TABLE_NAME

DEFAULT_MAX_ROWS = 200

# Verbs a read-only statement must not contain (as whole words not followed by "(").
FORBIDDEN_WORDS = (
    "insert", "update", "delete", "drop", "create", "alter", "merge", "truncate", "grant",
    "revoke", "unload", "msck", "replace", "call", "commit", "rollback", "set", "reset",
    "prepare", "execute", "deallocate", "show", "describe", "analyze", "vacuum", "optimize",
)

# One left-to-right tokenization: a single-quoted literal ('' stays inside), a
# double-quoted one, a -- comment to the end of the line, or a /* */ comment;
# unclosed ones run to the end. Replacing with $1$2$3$4 keeps just the quotes
# of literals and drops comments.
_LEXEMES = r"""(?s)(')(?:[^']|'')*+('|\z)|(")[^"]*+("|\z)|--[^\n]*+|/\*.*?(?:\*/|\z)"""
_FIRST_WORD = r"(?i)^(select|with)\b"
# The name that follows FROM or JOIN; a subquery has none.
_TABLE_REF = r"(?iU)\b(?:from|join)\b\s*+([\w.]+)"
# A WITH name stands before AS and an opening bracket, with or without a column list.
_CTE_NAME = r"(?iU)\b(\w+)\s*+(?:\([^()]*\)\s*+)?as\s*+\("


def run_adhoc(spark: SparkSession, sql: str, t: DataFrame | None = None,
              view: str = CURATED_TABLE_NAME) -> DataFrame:
    """Run a SELECT (CTEs, subqueries, unions, self-joins allowed) over the curated view.

    When ``t`` is given it is registered under ``view`` first. A statement that
    :func:`screen_statements` does not label 'ok' is refused. ``truncate(x)`` cuts
    the decimals of a number.
    """
    verdict = screen_statements(spark.range(1).select(F.lit(sql).alias("sql_text")), allowed_table=view).first()["verdict"]
    if verdict != "ok":
        raise ValueError(f"statement refused: {verdict}")
    if t is not None:
        t.createOrReplaceTempView(view)
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION truncate(x DOUBLE) RETURNS DOUBLE "
              "RETURN CASE WHEN x < 0 THEN ceil(x) ELSE floor(x) END")
    return spark.sql(sql)


ANSWER_SCHEMA = "statement int, row_no int, verdict string, label string, value double, truncated boolean"


def answer_statements(spark: SparkSession, statements: list[str], t: DataFrame, max_rows: int = DEFAULT_MAX_ROWS,
                      view: str = CURATED_TABLE_NAME) -> DataFrame:
    """What a read-only query tool answers: the first rows of each permitted statement, or its refusal.

    An answer has a label and a value, the first two columns of the result, in the result's
    order. ``truncated`` says that more than ``max_rows`` rows were found. A refused statement is
    not run and gives one row without either; one that Spark cannot run gives 'error' the same way.
    """
    log = spark.createDataFrame(list(enumerate(statements, 1)), "statement int, sql_text string")
    verdicts = {r["statement"]: r["verdict"] for r in screen_statements(log, allowed_table=view).collect()}
    answers = []
    for number, sql in enumerate(statements, 1):
        verdict, rows = verdicts[number], []
        if verdict == "ok":
            try:
                found = run_adhoc(spark, sql, t, view)
                found = found.toDF(*[f"c{i}" for i in range(len(found.columns))])
                value = F.col("c1").cast("string").try_cast("double") if len(found.columns) > 1 else F.lit(None).cast("double")
                rows = found.select(F.col("c0").cast("string"), value).take(max_rows + 1)
            except PySparkException:
                verdict = "error"
        answers += [(number, i, verdict, *row, len(rows) > max_rows) for i, row in enumerate(rows[:max_rows], 1)]
        if verdict != "ok":
            answers.append((number, 0, verdict, None, None, False))
    return spark.createDataFrame(answers, ANSWER_SCHEMA)


def effective_limit(requested: int | None, max_rows: int = DEFAULT_MAX_ROWS) -> int:
    """The row cap: the requested limit when it is at most ``max_rows``, else ``max_rows``."""
    if requested is None or requested > max_rows:
        return max_rows
    return max(requested, 0)


def bounded_result(df: DataFrame, order: list[Column], requested: int | None = None,
                   max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """The first rows of a result in the given order, with rank, row count and truncation.

    The top rows come from a distributed top-k (no global sort of the whole
    result); the total is one distributed count. ``truncated`` is true only
    when rows were cut.
    """
    limit = effective_limit(requested, max_rows)
    total = df.count()
    top = df.orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.withColumn("total_groups", F.lit(total).cast("bigint")).withColumn(
        "truncated", F.lit(total > limit))


def type_result_table(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Type an all-text result from declared types, keeping what does not parse.

    ``types`` maps a column to 'integer', 'float', 'boolean' or 'string'.
    Integers and floats (scientific notation included) use try_cast; booleans
    are true only for 'true' in any case. NULL stays NULL. A value that does not
    parse becomes NULL in its typed column and is kept, as text, in the
    ``unparsed`` map under its column name.
    """
    cols, unparsed = [], []
    for name in df.columns:
        raw = F.col(name)
        kind = types.get(name, "string")
        if kind == "integer":
            typed = F.trim(raw).try_cast("bigint")
        elif kind == "float":
            typed = F.trim(raw).try_cast("double")
        elif kind == "boolean":
            typed = F.when(raw.isNotNull(), F.lower(F.trim(raw)) == "true")
        else:
            typed = raw
        cols.append(typed.alias(name))
        if kind in ("integer", "float"):
            unparsed.append(F.when(raw.isNotNull() & typed.isNull(),
                                   F.struct(F.lit(name).alias("k"), raw.alias("v"))))
    kept = F.map_from_entries(F.filter(F.array(*unparsed), lambda e: e.isNotNull())) \
        if unparsed else F.create_map().cast("map<string,string>")
    return df.select(*cols, kept.alias("unparsed"))


def strip_comments_mask_literals(sql: Column) -> Column:
    """Drop comments and blank the contents of quoted text, in one scan."""
    return F.regexp_replace(sql, _LEXEMES, "$1$2$3$4")


def screen_statements(log: DataFrame, sql_col: str = "sql_text",
                      allowed_table: str = CURATED_TABLE_NAME) -> DataFrame:
    """Label each statement with the first rule it breaks, or 'ok'.

    Rules in order: 'empty', 'stacked' (a ';' remains after one final ';' is
    removed), 'not_select', 'forbidden' (a verb outside quoted text),
    'foreign_table' (a name after FROM or JOIN that is neither the allowed
    table, optionally schema-qualified, nor a WITH name) and 'no_table'.
    """
    masked = F.regexp_replace(
        F.regexp_replace(strip_comments_mask_literals(F.col(sql_col)), r"^(?U)\s+|(?U)\s+$", ""),
        r";$", "")
    body = F.regexp_replace(masked, r"(?U)\s+$", "")
    forbidden = r"(?iU)\b(" + "|".join(FORBIDDEN_WORDS) + r")\b(?!\s*\()"
    allowed = r"^(\w+\.)?" + allowed_table + r"$"

    staged = log.select(
        "*",
        body.alias("_body"),
    ).select(
        "*",
        F.transform(F.regexp_extract_all(F.col("_body"), F.lit(_TABLE_REF), 1),
                    lambda n: F.lower(F.regexp_replace(n, '"', ""))).alias("_refs"),
        F.transform(F.regexp_extract_all(F.col("_body"), F.lit(_CTE_NAME), 1),
                    lambda n: F.lower(F.regexp_replace(n, '"', ""))).alias("_ctes"),
    )
    refs, ctes = F.col("_refs"), F.col("_ctes")
    foreign = F.exists(refs, lambda r: ~r.rlike(allowed) & ~F.array_contains(ctes, r))
    has_table = F.exists(refs, lambda r: r.rlike(allowed))
    verdict = (
        F.when(F.col(sql_col).isNull() | (F.col("_body") == ""), F.lit("empty"))
        .when(F.instr(F.col("_body"), ";") > 0, F.lit("stacked"))
        .when(~F.col("_body").rlike(_FIRST_WORD), F.lit("not_select"))
        .when(F.col("_body").rlike(forbidden), F.lit("forbidden"))
        .when(foreign, F.lit("foreign_table"))
        .when(~has_table, F.lit("no_table"))
        .otherwise(F.lit("ok"))
    )
    return staged.withColumn("verdict", verdict).drop("_body", "_refs", "_ctes")
