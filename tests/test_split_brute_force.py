import math

from panelcast.plans import training


def test_split_matches_sorted_ranks(spark, sf001):
    got = training.chronological_split(spark, sf001).toPandas()
    keys = training.drop_incomplete_rows(spark, sf001).toPandas()
    ordered = keys.sort_values(["ts", "station_id"]).reset_index(drop=True)
    n = len(ordered)
    cut1, cut2 = math.floor(n * 0.70), math.floor(n * (0.70 + 0.15))
    ordered["rank"] = range(n)
    ordered["split"] = ["train" if r < cut1 else "val" if r < cut2 else "test" for r in ordered["rank"]]
    merged = ordered.merge(got, on=["station_id", "ts"], suffixes=("_exp", "_got"))
    assert len(merged) == n == len(got)
    assert (merged.rank_exp == merged.rank_got).all() and (merged.split_exp == merged.split_got).all()
