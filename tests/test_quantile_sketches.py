import random
from bisect import bisect_left, bisect_right

from courtline.operators import profile
from courtline.plans import audits, ingest

PROBS = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


def assert_ranks(row, values, slack=0.01):
    ordered = sorted(values)
    assert (row.n, row.min, row.max) == (len(ordered), ordered[0], ordered[-1])
    for label, q in PROBS.items():
        low, high = bisect_left(ordered, row[label]), bisect_right(ordered, row[label])
        assert high > low, f"{row[label]} is no value of the column"
        assert low - slack * len(ordered) <= q * len(ordered) <= high + slack * len(ordered)


def test_sketches_of_separate_seasons_merge(spark):
    rng = random.Random(2)
    seasons = {"a": [rng.gauss(0, 1) for _ in range(20_000)], "b": [rng.gauss(5, 3) for _ in range(300)], None: [7.0] * 4_000}
    stored = None
    for season, values in seasons.items():
        rows = spark.createDataFrame([(season, v, None) for v in [*values, None]], "season string, x double, empty double")
        sketch = profile.quantile_sketches(rows, ["x", "empty"], ["season"])
        stored = sketch if stored is None else stored.union(sketch)
    found = profile.merged_quantiles(stored, PROBS).collect()
    assert [r.column_name for r in found] == ["x"]
    assert_ranks(found[0], sum(seasons.values(), []))
    for row in profile.merged_quantiles(stored, PROBS, ["season"]).collect():
        assert_ranks(row, seasons[row.season])


def test_market_quantiles_hold_their_rank_error(spark, sf001):
    lines = ingest.betting_lines_clean(spark, sf001).select(*audits.MARKET_COLS).toPandas()
    rows = audits.approx_quantiles(spark, sf001).collect()
    assert {r.column_name for r in rows} == set(audits.MARKET_COLS)
    for row in rows:
        assert_ranks(row, lines[row.column_name].dropna().tolist())
