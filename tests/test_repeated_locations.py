"""Test replaying a synthetic log in which every location event is delivered three times."""

from pedalgrid.plans import matching
from tests.support import Dataset, at


def test_duplicate_locations_free_bike_once_without_shuffle(
    spark, tmp_path, as_if_large, monkeypatch
):
    captured_dfs = []
    original_stays = matching.Matcher.stays
    monkeypatch.setattr(
        matching.Matcher,
        "stays",
        lambda *args: captured_dfs.append(args[1]) or original_stays(*args),
    )
    position = {"lat": 44.0, "lon": 1.0}
    locations = [
        position | {"seq": n, "ts": at(20 * n), "bike_id": 7} for n in range(20)
    ] * 3
    requests = [
        position | {"seq": n, "ts": at(10 * n), "user_id": "a"} for n in range(40)
    ]
    data = Dataset.build(
        spark, tmp_path, bike_locations=locations, bike_requests=requests
    )
    result = data.run(matching.match_walk_limit)
    assert sorted((row["seq"], row["bike_id"]) for row in result) == [
        (n, None if n % 2 else 7) for n in range(40)
    ]
    assert (
        "Exchange"
        not in captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    )
