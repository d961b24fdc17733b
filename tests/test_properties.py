"""Property-based tests of cleaning and ID assignment, with frequent ties and key collisions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import samples
from tests.comparison import assert_matches_sql, connect_duckdb
from tripmart.crosscheck import crosscheck_sql
from tripmart.plans import gold, silver
from tripmart.quality.audits import row_funnel
from tripmart.sources.dataset import Dataset

# Synthetic raw values for each field, both valid and invalid.
FIELD_VALUES = {
    "start": ["2015-12-31 23:59:59", "2016-01-01 00:00:00", "2019-12-31 23:59:59"],
    "minutes": [12.5, 1 / 60, 0],
    "vendorid": ["1", " 1", None],
    "passenger_count": ["1", "6", "0", "two", None],
    "trip_distance": ["1.1", "01.10", "5e-4", "NaN"],
    "store_and_fwd_flag": ["N", "￿", "🚕", None],
    "pulocationid": ["1", "12", None],
    "dolocationid": ["23", "3", "123"],
    "tip_amount": ["0", "1.005", "-1", "NaN", "Infinity", "$2"],
    "total_amount": ["9.995", "0", "1000.01"],
}
RECORD_STRATEGY = st.builds(
    samples.zone_record,
    **{name: st.sampled_from(values) for name, values in FIELD_VALUES.items()},
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(RECORD_STRATEGY, min_size=100, max_size=150),
    tasks=st.integers(1, 7),
)
def test_results_do_not_depend_on_partitioning(spark, tmp_path_factory, records, tasks):
    data_dir = samples.write_dataset(
        tmp_path_factory.mktemp("generated"), {"zone_trips": records}
    )
    raw_df = Dataset(spark, data_dir).zone_trips().repartition(tasks)
    duck = connect_duckdb(data_dir)
    trips_df = silver.clean_trips(raw_df)
    assert_matches_sql(trips_df, duck, crosscheck_sql("silver_trips"))
    assert_matches_sql(
        gold.fact_trips(trips_df), duck, crosscheck_sql("gold_fact_trips")
    )
    _, raw_count, *outcome_counts, _ = row_funnel(raw_df).first()
    assert raw_count == sum(outcome_counts) == len(records)
