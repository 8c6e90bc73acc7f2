"""Provinces spelled in several ways."""

from __future__ import annotations

from seiscat.operators.provinces import province_spelling_variants


def test_case_and_composition_are_variants_and_nothing_else(spark):
    composed, decomposed = "Do\u00f1a", "Don\u0303a"
    own = [composed, composed, decomposed, "Dona", "Palawig", "Palawig ", "Abra", "ABRA", None]
    other = ["DO\u00d1A", "abra", "ABRA"]
    catalog, partner = (spark.createDataFrame([(p,) for p in rows], "province string") for rows in (own, other))
    rows = sorted(tuple(r) for r in province_spelling_variants(catalog, partner).collect())
    assert rows == sorted([
        ("ABRA", 1, 1, 3, "ABRA"),
        ("Abra", 1, 0, 3, "ABRA"),
        ("abra", 0, 1, 3, "ABRA"),
        ("DO\u00d1A", 0, 1, 3, composed),
        (composed, 2, 0, 3, composed),
        (decomposed, 1, 0, 3, composed),
    ])
