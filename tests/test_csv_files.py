"""Tests for reading CSV files from disk. All lines, including malformed ones, are synthetic."""

import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.compare import rows, values
from tests.support.tables import JANUARY, ZONES, write_csv, zone_lookup
from tripflow.feeds import FHV, GREEN, YELLOW
from tripflow.operators.frames import create_small_frame
from tripflow.sources.archive import FILE_COLUMNS, LINE_COLUMNS, LineArchive
from tripflow.sources.deliveries import Delivery, current
from tripflow.sources.zone_lookup import read_zone_csv, write_zone_csv

HEADER = "VendorID,tpep_pickup_datetime"


def make_archive(spark, *files):
    """Build an archive of January yellow taxi files from ``(name, header, lines)`` tuples."""
    file_rows = [
        (i, name, "yellow", JANUARY, header)
        for i, (name, header, _) in enumerate(files)
    ]
    file_lines = [(i, text) for i, (_, _, lines) in enumerate(files) for text in lines]
    line_rows = [(line_id, *line) for line_id, line in enumerate(file_lines)]
    return LineArchive(
        create_small_frame(spark, file_rows, FILE_COLUMNS),
        create_small_frame(spark, line_rows, LINE_COLUMNS),
    )


@pytest.mark.parametrize("feed", [GREEN, YELLOW, FHV])
def test_feed_is_inferred_from_header_for_nonstandard_filename(folder, feed):
    delivery = Delivery.at(
        write_csv(folder / "download.csv.gz", f"x,{feed.pickup.upper()}")
    )
    assert (delivery.feed, delivery.month) == (feed, None)
    with pytest.raises(ValueError, match="does not tell the month"):
        current([delivery])


@pytest.mark.parametrize(
    ("name", "header"), [("fhv_tripdata_2019-01.csv", HEADER), ("a.csv", "x")]
)
def test_mismatched_or_unrecognized_header_is_rejected(folder, name, header):
    with pytest.raises(ValueError, match="header"):
        Delivery.at(write_csv(folder / name, header))


def test_archived_deliveries_are_restored_as_part_files_with_headers(spark, folder):
    lines = [f"{n}, é" for n in range(12_000)]
    archive = make_archive(spark, ("a.csv.gz", HEADER, lines), ("b.csv", "x,y", []))
    large, empty = archive.restore(archive.deliveries, folder)
    parts = [
        gzip.decompress(part.read_bytes()).decode().splitlines()
        for part in Path(large.location.path).glob("part*.gz")
    ]
    assert len(parts) > 1 and {part[0] for part in parts} == {HEADER}
    assert sorted(line for part in parts for line in part[1:]) == sorted(lines)
    assert [part.read_text() for part in Path(empty.location.path).glob("part*")] == [
        "x,y\n"
    ]


def test_zone_lookup_csv_round_trip(spark, folder):
    assert (
        rows(read_zone_csv(write_zone_csv(zone_lookup(spark), folder / "zones")))
        == ZONES
    )


def test_zone_lookup_is_read_by_column_name(folder):
    header = '"Zone","LocationID",service_zone,Borough'
    file = write_csv(folder / "zones.csv", header, '"NA",7,N/A,')
    assert rows(read_zone_csv(file)) == [(7, None, "NA", "N/A")]
