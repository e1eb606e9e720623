"""Invariants the jobs promise, checked on the small and the odd tables."""

import math

import pytest

from marquee.plans import catalog, estimates, modelling, profit, quality

FOLDERS = ["small", "odd"]


@pytest.mark.parametrize("level", FOLDERS)
def test_catalogue_laws(spark, request, level):
    folder = request.getfixturevalue(level)
    graded = catalog.graded_catalog(spark, folder).collect()
    n = len(graded)
    assert sorted(r["position"] for r in graded) == list(range(n))
    profits = [r["profit"] for r in sorted(graded, key=lambda r: r["position"])]
    assert profits == sorted(profits, reverse=True)
    counts = catalog.catalog_counts(spark, folder).first()
    assert counts["graded_rows"] == n and counts["band_size"] == n // 5
    assert counts["merged_rows"] == catalog.merged_catalog(spark, folder).count()
    loss = {r["column_name"]: r for r in catalog.complete_row_loss_report(spark, folder).collect()}
    assert loss["*"]["joined_rows"] - loss["*"]["null_rows"] == counts["merged_rows"]
    grades = [r["grade"] for r in catalog.contiguous_grades(spark, folder).collect()]
    for g in "ABCD":
        assert grades.count(g) == n // 5


def test_estimates_within_bounds(spark, medium):
    graded = catalog.graded_catalog(spark, medium).select("profit").collect()
    values = sorted(r["profit"] for r in graded)
    n = len(values)
    for r in estimates.approx_profit_deciles(spark, medium).collect():
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["profit_at"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    from marquee.functions import text
    from marquee.sources.tables import Sources

    src = Sources(spark, medium)
    exact = {
        "movies": src.movies().select("title").distinct().count(),
        "movie_metadata": src.metadata().select(text.clean_title("movie_title")).distinct().count(),
        "top_grossing": src.chart().select("title").distinct().count(),
    }
    for r in estimates.approx_distinct_titles(spark, medium).collect():
        assert abs(r["distinct_titles"] - exact[r["source"]]) <= 0.05 * exact[r["source"]]


def test_feature_vectors_are_normalised(spark, small):
    rows = modelling.feature_vectors(spark, small).collect()
    width = modelling.feature_quartiles(spark, small).count()
    for r in rows:
        assert len(r["features"]) == width
        total = sum(abs(x) for x in r["features"])
        assert total == 0 or abs(total - 1) < 1e-9


def test_exact_quartiles_match_brute_force(spark, small):
    graded = catalog.graded_catalog(spark, small).collect()
    q = {r["feature"]: r for r in modelling.feature_quartiles(spark, small).collect()}
    n = len(graded)
    for name in ["budget", "imdb_score", "num_voted_users"]:
        vals = sorted(float(r[name]) for r in graded)
        assert q[name]["q1"] == vals[max(1, math.ceil(0.25 * n)) - 1]
        assert q[name]["q3"] == vals[max(1, math.ceil(0.75 * n)) - 1]


def test_split_is_by_film_and_near_fifth(spark, medium):
    rows = modelling.train_test_assignment(spark, medium).collect()
    sides = {}
    for r in rows:
        sides.setdefault(r["movie_id"], set()).add(r["side"])
    assert all(len(s) == 1 for s in sides.values())
    m = len(sides)
    share = sum(1 for s in sides.values() if "test" in s) / m
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / m)


def test_heavy_hitter_companies_within_bounds(spark, medium):
    import json

    from marquee.sources.tables import Sources

    movies = Sources(spark, medium).movies().collect()
    n = len(movies)
    truth = {}
    for r in movies:
        text = r["production_companies"]
        try:
            items = json.loads(text) if text and text.lstrip().startswith("[") else None
        except ValueError:
            items = None
        if not isinstance(items, list):
            continue
        for name in {i.get("name") for i in items if isinstance(i, dict)} - {None, ""}:
            truth[name] = truth.get(name, 0) + 1
    got = {r["company"]: r["films"] for r in estimates.approx_top_companies(spark, medium).collect()}
    for name, count in truth.items():
        if count >= 0.011 * n:
            assert name in got
        if count < 0.009 * n:
            assert name not in got
    for name, films in got.items():
        assert abs(films - truth[name]) <= 0.001 * n


def test_approximate_quartiles_within_rank_error(spark, medium):
    exact = {r["slot"]: r for r in modelling.feature_quartiles(spark, medium).collect()}
    approx = {r["slot"]: r for r in modelling.feature_quartiles_approx(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    graded = catalog.graded_catalog(spark, medium).collect()
    n = len(graded)
    for name in ["budget", "num_voted_users", "popularity"]:
        vals = sorted(float(r[name]) for r in graded)
        slot = next(s for s, r in exact.items() if r["feature"] == name)
        for col, p in [("q1", 0.25), ("q3", 0.75)]:
            v = approx[slot][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.001 * n + 1
