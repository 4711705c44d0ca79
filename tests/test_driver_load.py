"""Test that tables that scale with the input are not collected on the driver. All data is synthetic."""

from pedalgrid.plans.matching import Matcher
from pedalgrid.sources.tables import SCHEMAS
from tests.support import at, make_df


def test_request_and_inventory_joins_do_not_broadcast_matches(spark, as_micro_batches):
    rows = [
        {
            "seq": n,
            "ts": at(n),
            "bike_id": n,
            "user_id": "a",
            "lat": 1.0,
            "lon": n / 100,
        }
        for n in range(4)
    ]
    locations_df = make_df(spark, rows, SCHEMAS["bike_locations"])
    requests_df = make_df(spark, rows[:3], SCHEMAS["bike_requests"])
    match_result = Matcher().run(locations_df, requests_df)
    for df, expected_count in (match_result.answers, 3), (match_result.left_free(), 1):
        assert len(df.collect()) == expected_count
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
