"""Tests for building the stored catalog from files, updating it and exporting it."""

import csv
import json

from reelwise import schemas
from reelwise.plans import catalog
from reelwise.queries.loading import CATALOG_INPUTS, load_catalog
from reelwise.schemas import RECORD_FIELDS
from reelwise.sources.inputs import read_inputs
from tests.building import make_scraped_record, make_df
from tests.comparing import assert_rows_equal


def _write_json_array(path, *id_title_pairs):
    records = [
        dict(zip(RECORD_FIELDS, make_scraped_record(0, *pair)[1:]))
        for pair in id_title_pairs
    ]
    path.write_text(json.dumps(records, indent=2))


def test_builds_catalog_from_csv_and_json_files(spark, tmp_path):
    movies_csv = 'movieId,title,genres\n1,"A, The",War\n1,,War\n2,B,War\n3,C,War'
    (tmp_path / "m.csv").write_text(movies_csv)
    (tmp_path / "l.csv").write_text(
        "movieId,externalId,altId\n1,01,\n1,01,\n2,02,\n3,3,"
    )
    (tmp_path / "json").mkdir()
    first_batch = [("01", "Z old"), ("01", "New"), ("02", "Z old"), ("03", "C")]
    _write_json_array(tmp_path / "json/1.json", *first_batch)
    _write_json_array(tmp_path / "json/2.json", ("02", "Newer"), ("01", None))

    paths = [str(tmp_path / name) for name in ("m.csv", "l.csv", "json", "catalog")]
    catalog_df = catalog.replace_catalog_from_files(spark, *paths)

    expected = [(1, "New", 6.5, ["drama"]), (2, "Newer", 6.5, ["drama"])]
    assert_rows_equal(
        catalog_df.select("movie_id", "title", "score", "genres"), expected
    )


def test_repeated_update_is_noop_and_rebuild_overwrites_catalog(
    spark, awkward_dir, tmp_path
):
    movies_df, links_df, records_df, pages_df = read_inputs(
        spark, awkward_dir, *CATALOG_INPUTS, "movie_pages"
    )
    location = str(tmp_path)
    catalog.replace_catalog(movies_df, links_df, records_df, location)
    updated_df = catalog.update_from_pages(movies_df, links_df, pages_df, location)
    assert_rows_equal(
        catalog.update_from_pages(movies_df, links_df, pages_df, location), updated_df
    )
    assert len(catalog.catalog_table(spark, location).commits()) == 2
    assert catalog.replace_catalog(
        movies_df.limit(0), links_df, records_df, location
    ).isEmpty()


def test_export_is_readable_by_standard_csv_parser(spark, awkward_dir, tmp_path):
    catalog_df = load_catalog(spark, awkward_dir)
    catalog.export_csv(catalog_df, str(tmp_path))
    actual = []
    for path in tmp_path.glob("*/part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file, strict=True)
            actual += [(row["title"], json.loads(row["genres"])) for row in reader]
    assert_rows_equal(actual, catalog_df.select("title", "genres"))
    assert (
        catalog.export_csv(catalog_df.filter("movie_id = 1"), str(tmp_path)).count()
        == 1
    )


def test_exported_files_have_header_and_crlf_line_endings(spark, tmp_path):
    titles = ["a\nb", "a\r\nb", "\r", "\n", "\n\r", 'a "b", c', "", " ", None]
    rows = [
        ("007", n, title, "", None, None, "\\", "#", [])
        for n, title in enumerate(titles)
    ]
    repartitioned_df = make_df(spark, schemas.CATALOG, rows).repartition(20)
    exported_df = catalog.export_csv(repartitioned_df, str(tmp_path))
    assert_rows_equal(exported_df, rows)

    header = ",".join(exported_df.columns).encode() + b"\r\n"
    file_contents = [path.read_bytes() for path in tmp_path.glob("*/part-*")]
    assert all(content.startswith(header) for content in file_contents)
    assert b"".join(file_contents).count(b',"[]"\r\n') == len(rows)
    assert b'\r\n"007",0,"a\nb","",,,"\\","#","[]"\r\n' in b"".join(file_contents)
