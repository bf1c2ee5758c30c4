"""Estimated trip durations and sound styles, by how well they fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.operators.clusters import clusters
from stratum.plans import taxi, taxi_durations, tracks


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_durations_beat_the_mean(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = taxi_durations.duration_estimate(spark, data_dir).toPandas()
    silver = taxi.silver(spark, data_dir)
    early = F.col("tpep_pickup_datetime") < F.lit(taxi_durations.LEARN_BEFORE)
    assert len(rows) == silver.where(~early).count() > 0
    mean = silver.where(early).agg(F.avg("trip_duration_min")).first()[0]
    assert rows.estimated_min.between(0, 300).all()
    error = (rows.estimated_min - rows.trip_duration_min).abs().mean()
    assert error <= 0.55 * (mean - rows.trip_duration_min).abs().mean()


def test_unknown_distances_get_the_median_of_all(spark):
    past = spark.createDataFrame([(1.0, 6.0)] * 9 + [(22.0, 60.0)] * 6 + [(400.0, 1.0)], "trip_distance double, trip_duration_min double")
    new = spark.createDataFrame([(1.1,), (21.0,), (400.0,), (0.0,), (None,), (3.0,)], "trip_distance double")
    got = taxi_durations.estimate(new, taxi_durations.typical_durations(past)).collect()
    assert {r.trip_distance: r.estimated_min for r in got} == {1.1: 6.0, 21.0: 60.0, 400.0: 6.0, 0.0: 6.0, None: 6.0, 3.0: 6.0}


def test_styles_are_compact(spark, sf01):
    rows = tracks.sound_styles(spark, sf01).toPandas()
    silver = tracks.silver(spark, sf01).select("track_id", *tracks.SOUND).dropna().toPandas()
    assert sorted(rows.track_id) == sorted(silver.track_id) and set(rows["style"]) == set(range(1, 9))
    found = silver.merge(rows, on="track_id")
    at = found[tracks.SOUND].to_numpy()
    centres = np.array([at[found["style"] == s].mean(axis=0) for s in range(1, 9)])
    every = np.sqrt(((at[:, None] - centres[None]) ** 2).sum(axis=2))
    own = every[np.arange(len(at)), found["style"] - 1]
    assert np.allclose(own, found.distance)
    assert (own - every.min(axis=1) <= 0.02).mean() >= 0.98
    assert (own ** 2).sum() <= 0.6 * ((at - at.mean(axis=0)) ** 2).sum()


def test_few_and_missing_rows(spark, tmp_path):
    def store(df, table):
        df.write.mode("overwrite").parquet(str(tmp_path / table))
        return spark.read.parquet(str(tmp_path / table))

    rows = spark.createDataFrame([("a", 0.0), ("b", 0.0), ("c", 1.0), ("d", None), ("e", float("nan"))], "id string, x double")
    got = {r.id: (r.cluster, r.distance) for r in clusters(rows, ["x"], 4, store).collect()}
    assert got.keys() == {"a", "b", "c"} and got["a"] == got["b"] != got["c"] and got["c"][1] == 0
    assert clusters(rows.limit(0), ["x"], 4, store).count() == 0
