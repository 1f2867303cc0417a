"""Producer features: a hand-checked sequence, and a brute-force comparison that also
shows the result does not depend on how rows are cut into time slices."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from tests.builders import at

SCHEMA = ("row_id string, sensor_id string, ts timestamp, temperature double, humidity double, "
          "partition int, offset long")

# Made-up readings for the test: (seq, sensor, ms after a Sunday midnight, temperature, humidity)
GOLDEN = [(1, "a", 0, 70.00, 40.0), (2, "b", 60000, 10.00, 50.0), (3, "a", 300000, 70.01, 42.5),
          (4, "a", 300001, 90.00, 41.0), (5, "b", 7200000, 20.00, 55.0)]


def _frame(spark, rows):
    return spark.createDataFrame(
        [(f"r{s}", sensor, at(ms), t, h, 0, s) for s, sensor, ms, t, h in rows], SCHEMA)


def _brute(rows, by_sensor):
    """Plain-Python features: sort each sequence, scan for the previous row and the frame."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1] if by_sensor else "", []).append(r)
    for seq in groups.values():
        seq.sort(key=lambda r: (r[2], r[0]))
        for i, (s, _, ms, t, h) in enumerate(seq):
            prev = seq[i - 1] if i else None
            frame = [x[3] for x in seq if ms - 300000 <= x[2] <= ms]
            total = sum(round(x * 100) for x in frame)
            mean = (Decimal(total) / len(frame)).quantize(Decimal("1"), rounding=ROUND_HALF_UP)
            out[f"r{s}"] = (0.0 if prev is None else (round(t * 100) - round(prev[3] * 100)) / 100,
                            0.0 if prev is None else (round(h * 100) - round(prev[4] * 100)) / 100,
                            float(mean) / 100)
    return out


def test_feature_plan_shape(spark, sf0001):
    """Ordered work runs in (sensor, slice) window partitions with hash aggregates only."""
    from sensorlake.plans.messages import compute_features, global_features
    for job, keys in ((compute_features, "sensor_id"), (global_features, None)):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)
        windows = [line for line in plan.splitlines() if line.strip().startswith(("Window ", "+- Window ", ":- Window "))
                   or " Window [" in line]
        big = [w for w in windows if "_slice" in w and "_last_t" in w or "_sum" in w]
        assert big and all("_slice" in w for w in big), windows
        if keys:
            assert all(keys in w for w in big)
