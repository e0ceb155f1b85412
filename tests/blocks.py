"""Build OCR responses (flat block lists) from grids, for tests.

The documents are made up for the tests: ids, words and layout are invented.
"""

from __future__ import annotations

import random

from farecrest.sources.tables import OCR_DOCUMENTS_SCHEMA


def block(bid, kind, text=None, row=None, col=None, selection=None, children=None):
    rels = [{"type": "CHILD", "ids": list(children)}] if children is not None else None
    return {"id": bid, "block_type": kind, "text": text, "row_index": row, "column_index": col,
            "selection_status": selection, "relationships": rels}


def grid_blocks(grid, prefix="t", shuffle_seed=None):
    """Blocks of one TABLE holding ``grid`` (rows of cell texts); '' cells have no words."""
    blocks, cell_ids = [], []
    for r, row in enumerate(grid, start=1):
        for c, text in enumerate(row, start=1):
            cid = f"{prefix}c{r}_{c}"
            words = [w for w in text.split(" ") if w] if text else []
            wids = [f"{cid}w{i}" for i in range(len(words))]
            blocks.append(block(cid, "CELL", row=r, col=c, children=wids))
            blocks.extend(block(w, "WORD", text=t) for w, t in zip(wids, words))
            cell_ids.append(cid)
    table = block(f"{prefix}table", "TABLE", children=cell_ids)
    out = [table] + blocks
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(out)
    return out


def document(etag, blocks, key=None, pages=1, archived_at=None):
    import datetime as dt

    return {"etag": etag, "object_key": key or f"inbox/{etag}.pdf",
            "archived_at": archived_at or dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc),
            "page_count": pages, "blocks": blocks}


def documents_frame(spark, docs):
    return spark.createDataFrame(docs, OCR_DOCUMENTS_SCHEMA)
