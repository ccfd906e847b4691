"""Declared schemas of the input tables.

Reading with a declared schema skips inference, fails fast on a changed file and lets
Parquet prune every column a job does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = [
    "elevation", "aspect", "slope", "h_dist_hydrology", "v_dist_hydrology",
    "h_dist_roadways", "hillshade_9am", "hillshade_noon", "hillshade_3pm",
    "h_dist_fire_points",
]
WILDERNESS = [f"wilderness_{i}" for i in range(1, 5)]
SOILS = [f"soil_{i}" for i in range(1, 41)]

VOICE_FEATURES = [
    "fo_hz", "fhi_hz", "flo_hz", "jitter_pct", "jitter_abs", "jitter_rap", "jitter_ppq",
    "jitter_ddp", "shimmer", "shimmer_db", "shimmer_apq3", "shimmer_apq5", "shimmer_apq",
    "shimmer_dda", "nhr", "hnr", "rpde", "dfa", "spread1", "spread2", "d2", "ppe",
]

CLIMATE_LAYERS = ["bio1", "bio2", "bio5", "bio6", "bio7", "bio12", "bio15", "bio17", "biome"]


def _fields(*pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


D, I, L, S, TS = T.DoubleType(), T.IntegerType(), T.LongType(), T.StringType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "sightings": _fields(
        ("record_id", L), ("species", S), ("lon", D), ("lat", D), ("individuals", I),
        ("observed_at", TS), ("loaded_at", TS), ("observer", S), ("source", S), ("remarks", S)),
    "climate_cells": _fields(("layer", S), ("row", I), ("col", I), ("value", D)),
    "cover_plots": _fields(
        ("plot_id", L), *[(m, D) for m in MEASURES], *[(w, I) for w in WILDERNESS],
        *[(s, I) for s in SOILS], ("cover_type", I)),
    "probes": _fields(("probe_id", L), ("probe_name", S), ("gene_symbol", S), ("chromosome", S)),
    "patients": _fields(("sample_id", S), ("stage", S), ("sex", S), ("age", I),
                        ("enrolled_at", TS)),
    "expression_values": _fields(("probe_id", L), ("sample_id", S), ("value", D)),
    "blobs": _fields(("point_id", L), ("variance", I), ("x", D), ("y", D), ("z", D)),
    "voice_recordings": _fields(("recording", S), *[(f, D) for f in VOICE_FEATURES],
                                ("status", I)),
}


def schema_of(name: str) -> T.StructType:
    return SCHEMAS[name]
