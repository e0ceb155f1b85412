"""Round trips of the readers and writers: raw CSV exports and the OCR archive."""

from __future__ import annotations

from farecrest.operators import extract
from farecrest.session import run_dir
from farecrest.sources.documents import archive_blocks, read_blocks
from farecrest.sources.entities import read_raw_csv, write_raw_csv
from farecrest.sources.tables import Tables

from blocks import document, documents_frame, grid_blocks


def test_raw_csv_round_trip_and_bad_fields(spark, small_dir):
    tables = Tables(spark, small_dir)
    folder = f"{run_dir(spark, 'test-csv')}/hotels"
    write_raw_csv(tables.hotels, folder)
    back = read_raw_csv(spark, folder, "hotels")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, tables.hotels.collect()))
    bad = f"{run_dir(spark, 'test-csv-bad')}/hotels.csv"
    import os
    os.makedirs(os.path.dirname(bad), exist_ok=True)
    with open(bad, "w", encoding="utf-8") as out:
        out.write("hotel_id,hotel_name,city,stars,price_per_night\n")
        out.write("H1,Hotel Ñandú,Cusco,four,100.5\n")
        out.write("H2,Posada,Lima,3,80\n")
    rows = read_raw_csv(spark, bad, "hotels", corrupt_column="_corrupt").orderBy("hotel_id").collect()
    assert rows[0]["stars"] is None and rows[0]["hotel_name"] == "Hotel Ñandú"
    assert rows[0]["_corrupt"] is not None and rows[1]["_corrupt"] is None


def test_archive_and_replay_blocks(spark):
    docs = documents_frame(spark, [document("r1", grid_blocks([["h1", "h2"], ["a b", ""]])),
                                   document("r2", grid_blocks([["x"]]))])
    folder = f"{run_dir(spark, 'test-archive')}/ocr-raw"
    archive_blocks(docs, folder)
    replayed = read_blocks(spark, folder)

    def grids(df):
        rows = extract.reconstruct_grids(extract.explode_blocks(df)).collect()
        return sorted((r["run_id"], r["r"], tuple(r["cells"])) for r in rows)

    assert grids(replayed) == grids(docs)


def test_replay_leaves_declared_schema_alone(spark):
    from farecrest.sources.tables import OCR_DOCUMENTS_SCHEMA

    before = [f.name for f in OCR_DOCUMENTS_SCHEMA.fields]
    folder = f"{run_dir(spark, 'test-archive-schema')}/ocr-raw"
    archive_blocks(documents_frame(spark, [document("r", grid_blocks([["h"]]))]), folder)
    read_blocks(spark, folder).collect()
    assert [f.name for f in OCR_DOCUMENTS_SCHEMA.fields] == before
