"""Table reconstruction from OCR blocks, against grids built by the test."""

from __future__ import annotations

import random
import re

from farecrest.operators import extract

from blocks import block, document, documents_frame, grid_blocks


def grids_of(spark, docs):
    blocks = extract.explode_blocks(documents_frame(spark, docs))
    rows = extract.reconstruct_grids(blocks).collect()
    out = {}
    for r in sorted(rows, key=lambda x: (x["run_id"], x["r"])):
        out.setdefault(r["run_id"], []).append(list(r["cells"]))
    return out


def test_round_trip_of_random_grids(spark):
    rng = random.Random(7)
    docs, want = [], {}
    for i in range(12):
        n_rows, n_cols = rng.randint(1, 6), rng.randint(1, 5)
        grid = [[rng.choice(["", "a", "b c", "Ñuñoa 12", "x y z"]) for _ in range(n_cols)]
                for _ in range(n_rows)]
        grid[0][0] = "h"
        docs.append(document(f"doc{i}", grid_blocks(grid, shuffle_seed=i)))
        want[f"doc{i}"] = grid
    assert grids_of(spark, docs) == want


def test_words_checkbox_dangling_ids_and_ignored_blocks(spark):
    blocks = [
        block("t", "TABLE", children=["c11", "c12", "c21", "c22", "m1", "missing"]),
        block("c11", "CELL", row=1, col=1, children=["w2", "w1"]),
        block("c12", "CELL", row=1, col=2, children=["s1", "s2", "gone"]),
        block("c21", "CELL", row=2, col=1, children=[]),
        block("c22", "CELL", row=2, col=2, children=["w3"]),
        block("m1", "MERGED_CELL", row=1, col=1, children=["w3"]),
        block("w1", "WORD", text="ID"), block("w2", "WORD", text="Booking"),
        block("w3", "WORD", text="B1"),
        block("s1", "SELECTION_ELEMENT", selection="SELECTED"),
        block("s2", "SELECTION_ELEMENT", selection="NOT_SELECTED"),
        block("title", "TABLE_TITLE", text="Bookings"), block("p", "PAGE"),
    ]
    got = grids_of(spark, [document("d", blocks)])
    assert got == {"d": [["Booking ID", "X"], ["", "B1"]]}


def test_later_listed_cell_wins_a_position(spark):
    blocks = [
        block("t", "TABLE", children=["a", "b"]),
        block("a", "CELL", row=1, col=1, children=["w1"]),
        block("b", "CELL", row=1, col=1, children=["w2"]),
        block("w1", "WORD", text="first"), block("w2", "WORD", text="second"),
    ]
    assert grids_of(spark, [document("d", blocks)]) == {"d": [["second"]]}


def test_missing_rows_and_columns_are_filled(spark):
    blocks = [
        block("t", "TABLE", children=["a", "b"]),
        block("a", "CELL", row=2, col=1, children=["w"]), block("b", "CELL", row=4, col=3, children=["w"]),
        block("w", "WORD", text="x"),
    ]
    assert grids_of(spark, [document("d", blocks)]) == {"d": [["", "", ""], ["x", "", ""], ["", "", ""], ["", "", "x"]]}


def test_duplicate_ids_resolve_to_the_last_block(spark):
    blocks = [
        block("t", "TABLE", children=["c"]),
        block("c", "CELL", row=1, col=1, children=["w"]),
        block("w", "WORD", text="old"), block("w", "WORD", text="new"),
    ]
    assert grids_of(spark, [document("d", blocks)]) == {"d": [["new"]]}


def test_links_are_resolved_in_one_sorted_pass(spark):
    docs = [document("doc", grid_blocks([["h", "i"], ["a b", "c"]]))]
    links = extract.resolved_links(extract.explode_blocks(documents_frame(spark, docs)))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange") == 1
    assert links.where("parent_type = 'CELL'").count() == 5


def test_lists_of_links_are_exploded_in_compiled_code(spark):
    docs = [document("doc", grid_blocks([["h", "i"], ["a b", "c"]]))]
    links = extract.resolved_links(extract.explode_blocks(documents_frame(spark, docs)))
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert re.search(r"\*\(\d+\) Generate posexplode\(named", plan)


def test_links_of_several_lists_keep_their_order(spark):
    cell = block("c", "CELL", row=1, col=1)
    cell["relationships"] = [{"type": "CHILD", "ids": ["w2", "lost", None]}, {"type": "CHILD", "ids": None},
                             {"type": "VALUE", "ids": ["w3"]}, {"type": "CHILD", "ids": ["w1", "w2"]}]
    words = [block(f"w{i}", "WORD", text=str(i)) for i in (1, 2, 3)]
    assert grids_of(spark, [document("d", [block("t", "TABLE", children=["c"]), cell, *words])]) == {"d": [["2 1 2"]]}


def test_largest_table_is_chosen_and_ties_go_first(spark):
    small = grid_blocks([["x"]], prefix="s")
    big = grid_blocks([["h1", "h2"], ["a", "b"], ["c", "d"]], prefix="b")
    twin = grid_blocks([["t1", "t2"], ["e", "f"], ["g", "h"]], prefix="z")
    got = grids_of(spark, [document("d", small + big + twin)])
    assert got == {"d": [["h1", "h2"], ["a", "b"], ["c", "d"]]}


def test_grid_diagnostics(spark):
    grid = [["h1", "h2"], ["", "b"], ["", " "], ["c", "d"]]
    docs = documents_frame(spark, [document("d", grid_blocks(grid), pages=2),
                                   document("none", [block("p", "PAGE")])])
    got = {r["run_id"]: r.asDict() for r in extract.grid_diagnostics(docs).collect()}
    assert got["d"] == {"run_id": "d", "page_count": 2, "tables": 1, "header_width": 2,
                        "data_rows": 3, "blank_rows": 1, "empty_cells": 3}
    assert got["none"]["header_width"] is None and got["none"]["data_rows"] == 0


def test_arrival_events_in_both_shapes(spark):
    import datetime as dt

    bodies = [
        ("e1", '{"detail": {"bucket": {"name": "b"}, "object": {"key": "inbox/a+b%C3%91.pdf", '
               '"etag": "\\"abc\\""}}}'),
        ("e2", '{"bucket": "b", "key": "inbox/a+b%C3%91.pdf", "etag": "abc"}'),
        ("e3", '{"bucket": "b", "key": "inbox/c.PDF.bak"'),
        ("e4", '{"bucket": "b", "key": "inbox/known.png"}'),
        ("e5", '{"bucket": "b"}'),
    ]
    t = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(e, t, b) for e, b in bodies],
                                   "event_id string, received_at timestamp, body string")
    docs = documents_frame(spark, [document("etag-known", [], key="inbox/known.png")])
    parsed = {r["event_id"]: r for r in extract.parse_arrival_events(events).collect()}
    assert parsed["e1"]["object_key"] == "inbox/a bÑ.pdf" and parsed["e1"]["etag"] == "abc"
    assert parsed["e3"]["status"] == "unparseable" and parsed["e5"]["status"] == "no_key"
    runs = {(r["object_key"], r["run_id"]): r for r in extract.arrival_runs(events, docs).collect()}
    assert runs[("inbox/a bÑ.pdf", "abc")]["events"] == 2
    assert runs[("inbox/known.png", "etag-known")]["accepted"] is True
    assert len(runs) == 2
