"""Tests that the coverage report's datasets stay small on disk when descriptions repeat."""

from __future__ import annotations

from shelfmart.plans.enrichment import extract_enrich_and_check
from shelfmart.plans.volume_cache import VolumeCache
from shelfmart.schemas import LEGACY_BOOKS
from shelfmart.sources.sales import read_sales
from tests.rows import make_df, sale, staged, values, volume_body
from tests.services import volume_service


def test_repeated_descriptions_are_stored_compactly_without_truncation(spark, tmp_path):
    # Synthetic description, made up for this test.
    description = "\n".join(f'Line {i}, "quoted" in part.' for i in range(40))
    service = volume_service(
        spark, ("intitle:Maps", 200, volume_body(description=description))
    )
    sales = staged(
        spark, *(sale(staging_id, title="Maps") for staging_id in range(200))
    )
    output = tmp_path / "output"
    cache = VolumeCache(spark, str(tmp_path / "cache"))
    books = make_df(spark, LEGACY_BOOKS, [])

    report = extract_enrich_and_check(sales, books, str(output), cache, service).first()
    assert (report.total_rows, report.with_description) == (200, 200)
    assert (
        values(read_sales(spark, str(output / "enriched")), "google_description")
        == [description] * 200
    )
    assert (
        sum(part.stat().st_size for part in output.rglob("part-*"))
        < 200 * len(description) / 10
    )
