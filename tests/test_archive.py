"""Test that archived files are restored with their exact content."""

from __future__ import annotations

import gzip
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparison import collect_rows
from tests.samples import create_df
from tripmart.sources import landing
from tripmart.sources.archive import restore_landing_folder


@pytest.mark.parametrize("hot_file", ["hot.csv.gz", "hot.txt"])
def test_large_chunked_file_is_restored_byte_for_byte(spark, configure, hot_file):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_by_file = {
        hot_file: [
            "a,b",
            *(f"{number},ñ" if number % 9 else "" for number in range(900)),
        ],
        "small.csv.gz": ["c", " x "],
        "header_only.csv.gz": ["d"],
    }
    file_rows = [
        (name, lines[0], datetime(1970, 1, 2)) for name, lines in lines_by_file.items()
    ]
    data_lines = [
        (name, line) for name, lines in lines_by_file.items() for line in lines[1:]
    ]
    line_rows = [(3 * index - 100, *line) for index, line in enumerate(data_lines)][
        ::-1
    ]
    folder = restore_landing_folder(
        create_df(spark, "trip_files", file_rows),
        create_df(spark, "trip_file_lines", line_rows),
        piece_lines=70,
    )

    expected_summaries = []
    for name, lines in sorted(lines_by_file.items()):
        path = Path(urlparse(folder).path) / name
        content = (
            gzip.decompress(path.read_bytes())
            if name.endswith(".gz")
            else path.read_bytes()
        )
        assert content.decode() == "".join(f"{line}\n" for line in lines)
        assert path.stat().st_mtime == 86_400
        expected_summaries.append(
            (name, lines[0], len(content), sum(map(bool, lines[1:])))
        )
    assert (
        sorted(collect_rows(landing.summarize_files(spark, folder)))
        == expected_summaries
    )
