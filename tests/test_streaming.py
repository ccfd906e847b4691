"""Streaming totals equal batch totals, across batches, repeats and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sylvan.plans.sightings import valid_sightings
from sylvan.sources.schemas import SCHEMAS
from sylvan.streaming import sighting_totals as st

T0 = dt.datetime(2020, 1, 15, 12, 0, 0)


def _rows(start, n):
    # Made-up sighting records for the test.
    out = []
    for i in range(start, start + n):
        name = ["Alpha beta", " alpha  BETA", "Gamma delta", None, "  "][i % 5]
        lon, lat = [(-60.0, 0.0), (-84.9, 19.9), (-40.0, -25.0), (None, None), (10.0, 10.0)][i % 5 if i % 7 else 4]
        seen = T0 + dt.timedelta(days=11 * i)
        late = dt.timedelta(days=400 if i % 4 == 0 else 1)
        out.append((1000 + i, name, lon, lat, (i % 3) or None, seen, seen + late, "obs", "field_survey", None))
    return out


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS["sightings"]).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_survives_restart_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(root, "landing")
    first, second = _rows(0, 40), _rows(40, 40)
    _write(spark, landing, "part-a", first)
    _write(spark, landing, "part-b", second[:20] + first[:5])  # repeats across files
    state = os.path.join(root, "state")
    kw = dict(checkpoint=state, glob="*.parquet", max_files_per_trigger=1)
    cells1 = st.stream_cell_counts(spark, landing + "/*", **kw)
    assert cells1.count() > 0
    # New arrivals after a stop: a file with fresh rows and repeats of earlier ones.
    _write(spark, landing, "part-c", second[20:] + first[10:15] + second[:3])
    cells = st.stream_cell_counts(spark, landing + "/*", **kw).collect()

    batch = valid_sightings(spark.createDataFrame(first + second, SCHEMAS["sightings"]))
    want = batch.groupBy("species", "row", "col").agg(
        F.count(F.lit(1)).alias("n_records"), F.coalesce(F.sum("individuals"), F.lit(0)).alias("n_individuals"),
        F.min("observed_at").alias("first_observed"), F.max("observed_at").alias("last_observed")).collect()
    as_set = lambda rows: sorted(tuple(r[c] for c in ["species", "row", "col", "n_records", "n_individuals",
                                                      "first_observed", "last_observed"]) for r in rows)
    assert as_set(cells) == as_set(want)


def test_monthly_counts_update_past_months(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(root, "landing")
    rows = _rows(0, 60)
    _write(spark, landing, "part-a", rows[:30])
    _write(spark, landing, "part-b", rows[30:] + rows[:10])
    out = st.stream_monthly_counts(spark, landing + "/*", glob="*.parquet", max_files_per_trigger=1).collect()
    batch = valid_sightings(spark.createDataFrame(rows, SCHEMAS["sightings"]))
    late = (F.unix_micros("loaded_at") - F.unix_micros("observed_at")) > F.lit(st.LATE_SECONDS * 1_000_000)
    want = batch.groupBy("species", st.month_start(F.col("observed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(late.cast("long")).alias("n_late")).collect()
    key = lambda rs: sorted((r["species"], r["month"], r["n_records"], r["n_late"]) for r in rs)
    assert key(out) == key(want)
    assert all(r["month"].day == 1 and r["month"].hour == 0 for r in out)


def test_table_as_one_file_or_as_parts(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    spark.read.parquet(f"{sf001}/sightings.parquet").repartition(3).write.parquet(f"{root}/sightings.parquet")
    whole, parts = (sorted(st.stream_cell_counts(spark, d).collect()) for d in (sf001, root))
    assert whole and whole == parts
