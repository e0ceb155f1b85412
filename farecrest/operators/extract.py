"""Rebuild document tables from OCR blocks, and turn arrival events into runs.

An OCR response is a flat list of blocks linked by ids: TABLE -> CELL ->
WORD or SELECTION_ELEMENT. Ids resolve within one document only. All documents
are rebuilt at once, as grouped aggregates and windows: blocks and the links to
them meet by id, words join into cells, cells into rows, and the largest table
stays. Rows are dealt over the tasks once, by run; every later key starts with
the run, so no step needs another shuffle, and a task holds one row or one id's
links at a time, never a whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farecrest.functions.text import trim_unicode

# Extensions extraction accepts, compared without case.
DOCUMENT_EXTENSIONS = ("pdf", "png", "jpg", "jpeg", "tiff", "tif")

ARRIVAL_BODY_SCHEMA = T.StructType([
    T.StructField("detail", T.StructType([
        T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("object", T.StructType([
            T.StructField("key", T.StringType()),
            T.StructField("etag", T.StringType()),
        ])),
    ])),
    T.StructField("bucket", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("time", T.StringType()),
])


def last_extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the final path segment ('' when none)."""
    segment = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(segment, r"\.([^.]*)$", 1))


def is_document(path: Column, extensions=DOCUMENT_EXTENSIONS) -> Column:
    """Whether a path names a document extraction accepts."""
    return last_extension(path).isin(list(extensions))


def parse_arrival_events(events: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse object-created notifications in either shape, with a status per event.

    The nested shape (detail.bucket.name, detail.object.key/etag) is read when
    ``detail`` is present, else the flat one. Keys are URL form decoded ('+' is
    a space) and quotes around the eTag are removed. ``status`` is
    'unparseable' for text that is not JSON, 'no_key' when no key is given,
    else 'ok'; bad events never fail the job.
    """
    body = F.col(body_col)
    parsed = F.from_json(body, ARRIVAL_BODY_SCHEMA)
    nested = parsed["detail"].isNotNull()
    raw_key = F.when(nested, parsed["detail"]["object"]["key"]).otherwise(parsed["key"])
    bucket = F.when(nested, parsed["detail"]["bucket"]["name"]).otherwise(parsed["bucket"])
    etag = F.when(nested, parsed["detail"]["object"]["etag"]).otherwise(parsed["etag"])
    key = F.coalesce(F.try_url_decode(raw_key), raw_key)
    clean_etag = F.btrim(etag, F.lit('"'))
    status = (
        F.when(F.try_parse_json(body).isNull(), F.lit("unparseable"))
        .when(raw_key.isNull() | (raw_key == ""), F.lit("no_key"))
        .otherwise(F.lit("ok"))
    )
    return events.select(
        "*",
        bucket.alias("bucket"),
        key.alias("object_key"),
        F.when(clean_etag != "", clean_etag).alias("etag"),
        status.alias("status"),
    )


def assign_run_id(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Run id of each parsed event: its eTag, else the eTag archived for the same key.

    The lookup is a left join on the object key against one eTag per key.
    """
    by_key = documents.groupBy(F.col("object_key").alias("_key")).agg(
        F.min("etag").alias("_archived_etag"))
    joined = events.join(by_key, events["object_key"] == by_key["_key"], "left")
    return joined.withColumn("run_id", F.coalesce(F.col("etag"), F.col("_archived_etag"))) \
        .drop("_key", "_archived_etag")


def arrival_runs(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct document runs behind the notifications, so repeated events add nothing.

    One row per (bucket, object_key, run_id) of parseable events with a key;
    ``accepted`` says whether extraction takes the file; ``events`` counts the
    notifications behind it and ``first_received`` is the earliest.
    """
    parsed = parse_arrival_events(events).filter(F.col("status") == "ok")
    with_runs = assign_run_id(parsed, documents)
    return with_runs.groupBy("bucket", "object_key", "run_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("received_at").alias("first_received"),
    ).select(
        "run_id", "bucket", "object_key", is_document(F.col("object_key")).alias("accepted"),
        "events", "first_received",
    )


def explode_blocks(documents: DataFrame) -> DataFrame:
    """One row per block: (run_id, pos, block fields), pos being its place in the response."""
    exploded = documents.select(F.col("etag").alias("run_id"),
                                F.posexplode("blocks").alias("pos", "b"))
    return exploded.select("run_id", "pos", "b.*")


def resolved_links(blocks: DataFrame) -> DataFrame:
    """Every CHILD link of a TABLE or CELL with the block it names, the last one listed with that id.

    (run_id, parent, parent_type, link_pos, child), where ``parent`` is the parent's
    position and ``link_pos`` the link's place among all those of its parent. Links to ids
    that name nothing are left out.
    """
    block = F.struct("pos", "block_type", "text", "selection_status", "row_index", "column_index")
    children = F.filter("relationships", lambda rel: (rel["type"] == "CHILD") & rel["ids"].isNotNull())
    listed = F.when(F.col("block_type").isin("TABLE", "CELL"), F.flatten(children["ids"]))
    # A block's own id comes first, then those it links to. The list is a column of its own, as
    # Spark compiles the explode of a column, but not one that works out a list as it goes.
    named = blocks.filter(F.col("run_id").isNotNull()).withColumn(
        "named", F.concat(F.array("id"), F.coalesce(listed, F.array().cast("array<string>"))))
    entries = named.select("run_id", "pos", "block_type", block.alias("block"), F.posexplode("named").alias("link_pos", "id"))
    is_link = F.col("link_pos") > 0
    # Sorted by id, with the blocks before the links: each link takes the last block above it.
    # The ids' hash comes first, as numbers are compared much faster than texts.
    above = Window.partitionBy(F.xxhash64("run_id", "id"), "run_id", "id").orderBy("is_link", "parent").rowsBetween(Window.unboundedPreceding, 0)
    return (
        entries.filter(F.col("id").isNotNull())
        .select("run_id", "id", is_link.alias("is_link"), F.col("pos").alias("parent"), "link_pos",
                F.when(is_link, F.col("block_type")).alias("parent_type"), F.when(~is_link, F.col("block")).alias("block"))
        .repartition("run_id")
        .withColumn("child", F.last("block", ignorenulls=True).over(above))
        .filter(F.col("is_link") & F.col("child").isNotNull())
        .select("run_id", "parent", "parent_type", "link_pos", "child")
    )


def table_cells(blocks: DataFrame) -> DataFrame:
    """Every table's cells at their (r, c), the later listed cell winning a position.

    A cell's text is its CHILD words in listed order, joined by single spaces. A
    selected checkbox reads 'X'; unselected ones and other blocks give nothing.
    """
    child_type = F.col("child.block_type")
    piece = (
        F.when(child_type == "WORD", F.coalesce("child.text", F.lit("")))
        .when((child_type == "SELECTION_ELEMENT") & (F.col("child.selection_status") == "SELECTED"), F.lit("X"))
    )
    in_cell = F.col("parent_type") == "CELL"
    placed = (child_type == "CELL") & F.col("child.row_index").isNotNull() & F.col("child.column_index").isNotNull()
    place = F.struct(F.col("parent").alias("table_pos"), "link_pos",
                     F.col("child.row_index").alias("r"), F.col("child.column_index").alias("c"))
    cells = (
        resolved_links(blocks)
        .groupBy("run_id", F.when(in_cell, F.col("parent")).otherwise(F.col("child.pos")).alias("cell_pos"))
        .agg(F.sort_array(F.collect_list(F.when(in_cell & piece.isNotNull(), F.struct("link_pos", piece.alias("piece"))))).alias("parts"),
             F.collect_list(F.when(~in_cell & placed, place)).alias("places"))
    )
    text = trim_unicode(F.array_join("parts.piece", " "))
    return (
        cells.select("run_id", text.alias("text"), F.explode("places").alias("place")).select("run_id", "text", "place.*")
        .groupBy("run_id", "table_pos", "r", "c").agg(F.max_by("text", "link_pos").alias("text"))
    )


def select_largest_table(rows: DataFrame) -> DataFrame:
    """Of table rows (run_id, table_pos, r, last_col, ...) those of each document's largest table, with its ``n_cols``.

    The largest has the most positions, rows times columns; ties go to the first listed.
    """
    table = Window.partitionBy("run_id", "table_pos")
    sized = rows.withColumn("n_cols", F.max("last_col").over(table)).withColumn("n_cells", F.max("r").over(table) * F.col("n_cols"))
    rank = F.struct("n_cells", -F.col("table_pos"))
    return (sized.withColumn("largest", F.max(rank).over(Window.partitionBy("run_id")))
            .filter((rank == F.col("largest")) & (F.col("n_cells") > 0)).drop("largest", "n_cells", "last_col"))


def reconstruct_grids(blocks: DataFrame) -> DataFrame:
    """Dense rows of each document's chosen table: (run_id, r, cells), r from 1.

    Gaps are ''. Rows without any cell still appear, as all-empty rows.
    """
    rows = table_cells(blocks).groupBy("run_id", "table_pos", "r").agg(
        F.map_from_entries(F.collect_list(F.struct("c", "text"))).alias("row_map"), F.max("c").alias("last_col"))
    chosen = select_largest_table(rows).filter(F.col("r") > 0)
    # Each row also stands for the rows missing before it.
    before = F.coalesce(F.lag("r").over(Window.partitionBy("run_id").orderBy("r")), F.lit(0))
    filled = chosen.withColumn("before", before).select(
        "run_id", "n_cols", "row_map", F.col("r").alias("own"), F.explode(F.sequence(F.col("before") + 1, F.col("r"))).alias("r"))
    return filled.select("run_id", "r", F.transform(
        F.sequence(F.lit(1), F.col("n_cols")),
        lambda c: F.coalesce(F.when(F.col("r") == F.col("own"), F.try_element_at(F.col("row_map"), c)), F.lit(""))).alias("cells"))


def split_header_rows(grids: DataFrame) -> DataFrame:
    """Row 1 is the header; every later row r becomes (run_id, row_no = r - 1, header, cells)."""
    header = F.first("cells").over(Window.partitionBy("run_id").orderBy("r"))
    return grids.withColumn("header", header).filter(F.col("r") > 1).select(
        "run_id", (F.col("r") - 1).cast("int").alias("row_no"), "header", "cells")


def extraction_status(documents: DataFrame) -> DataFrame:
    """Per document: 'ok' with its table, or 'no_table'; never an exception."""
    found = reconstruct_grids(explode_blocks(documents)).filter(F.col("r") == 1).select("run_id", F.lit("ok").alias("_ok"))
    return documents.select(F.col("etag").alias("run_id")).join(found, "run_id", "left") \
        .select("run_id", F.coalesce("_ok", F.lit("no_table")).alias("status"))


def grid_diagnostics(documents: DataFrame) -> DataFrame:
    """Per archived document: pages, tables found, chosen table width, rows, blanks, empties."""
    data = F.col("r") > 1
    per_doc = reconstruct_grids(explode_blocks(documents)).groupBy("run_id").agg(
        F.max(F.size("cells")).alias("header_width"),
        F.count_if(data).alias("data_rows"),
        F.count_if(data & ~F.exists("cells", lambda x: trim_unicode(x) != "")).alias("blank_rows"),
        F.sum(F.when(data, F.size(F.filter("cells", lambda x: x == "")))).alias("empty_cells"),
    )
    tables = F.size(F.filter(F.coalesce("blocks.block_type", F.array().cast("array<string>")), lambda t: t == "TABLE"))
    base = documents.select(F.col("etag").alias("run_id"), "page_count", tables.alias("tables"))
    return base.join(per_doc, "run_id", "left").select(
        "run_id", "page_count", "tables", "header_width",
        F.coalesce("data_rows", F.lit(0)).cast("int").alias("data_rows"),
        F.coalesce("blank_rows", F.lit(0)).cast("int").alias("blank_rows"),
        F.coalesce("empty_cells", F.lit(0)).cast("bigint").alias("empty_cells"),
    )
