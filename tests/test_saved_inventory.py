"""Test the parsing cost of reading a saved inventory, using a synthetic file with malformed entries."""

from pedalgrid.plans import inventory
from tests.support import Dataset, at


def test_each_file_and_each_entry_is_parsed_once(spark, tmp_path):
    body = '{"1": [1.5, "2.5", 9], "2": [3], "3": [91, 0], "x": [1, 1], "4": [0, 0], "4": null}'
    data = Dataset.build(
        spark, tmp_path, inventory_files=[{"file_id": 1, "ts": at(0), "body": body}]
    )
    inventory_df = inventory.read_saved_inventory(spark, data.folder).select(
        "bike_id", "lat", "lon"
    )
    assert inventory_df.collect() == [(1, 1.5, 2.5)]
    assert (
        inventory_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("from_json(")
        == 2
    )
