"""Properties: pivoting undoes unpivoting, and results do not depend on partitioning.
The generated rows are made up for the test."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake.operators import analytics
from sensorlake.operators.points import pivot_points
from sensorlake.schemas import READING_POINT_FIELDS
from tests.builders import POINT_SCHEMA, SUNDAY

values = st.one_of(st.none(), st.floats(min_value=-1000, max_value=1000, allow_nan=False))
wide_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(min_value=0, max_value=50),
              st.fixed_dictionaries({f: values for f in READING_POINT_FIELDS})),
    min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(wide_rows)
def test_pivot_undoes_unpivot(spark, rows):
    points, seq = [], 0
    for sensor, minute, fields in rows:
        time = SUNDAY + dt.timedelta(minutes=minute)
        for field, value in fields.items():
            if value is not None:
                seq += 1
                # an older write of the same point that the latest one must override
                points.append((seq, "sensor_data", sensor, None, time, field, value - 1.0))
                seq += 1
                points.append((seq, "sensor_data", sensor, "site_00", time, field, value))
    df = spark.createDataFrame(points, POINT_SCHEMA)
    got = {(r.sensor_id, r.time.replace(tzinfo=None)): tuple(r[f] for f in READING_POINT_FIELDS)
           for r in pivot_points(df).collect()}
    want = {(s, (SUNDAY + dt.timedelta(minutes=m)).replace(tzinfo=None)):
            tuple(f[k] for k in READING_POINT_FIELDS)
            for s, m, f in rows if any(v is not None for v in f.values())}
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sf001):
    points = spark.read.parquet(f"{sf001}/sensor_points.parquet")
    as_of = "2025-03-31 00:00:00"
    one = analytics.sensor_stats(points.coalesce(1), as_of, 48).collect()
    many = analytics.sensor_stats(points.repartition(13), as_of, 48).collect()

    def norm(rows):
        return sorted((r.sensor_id, r.reading_count, round(r.avg_temperature or 0, 9),
                       r.last_reading, r.location) for r in rows)
    assert norm(one) == norm(many)
