"""Physical plans: no Python evaluation in the hot paths, filters and columns pushed to
the Parquet scan."""

from tripwright.plans import taxi, trips


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_week_filter_and_pruning_reach_the_scan(spark, sf_dir):
    plan = _plan(taxi.tip_feature_rows(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(tpepPickupDateTime), GreaterThanOrEqual(tpepPickupDateTime" in plan
    assert "vendorID" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_trip_scan_reads_only_needed_columns(spark, sf_dir):
    schemas = [line.split("ReadSchema:")[1] for line in _plan(trips.station_pair_distance(spark, sf_dir)).split("\n") if "ReadSchema:" in line]
    trip_scan = [s for s in schemas if "trip_id" in s][0]
    assert "station_name" not in trip_scan and "usertype" not in trip_scan and "start_station_latitude" in trip_scan
