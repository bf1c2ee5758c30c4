import tempfile

import numpy as np
import pytest
from stratum.plans import tracks
from stratum.sources import sinks


def _store(spark):
    root = tempfile.mkdtemp(prefix="neighbours-")
    return lambda df, name: sinks.store_version(df, f"{root}/{name}")


def _all_distances(at):
    return np.sqrt(((at[:, None, :] - at[None, :, :]) ** 2).sum(axis=2))


def test_similar_tracks_are_nearly_always_the_nearest(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = tracks.similar_sound(spark, folder).toPandas()
    silver = tracks.silver(spark, folder).select("track_id", *tracks.SOUND).toPandas().dropna()
    at, places = silver[tracks.SOUND].to_numpy(), dict(zip(silver["track_id"], range(len(silver))))
    distances = _all_distances(at)
    np.fill_diagonal(distances, np.inf)
    fifth = np.sort(distances, axis=1)[:, 4]
    a, b = found["track_id"].map(places).to_numpy(), found["similar_track_id"].map(places).to_numpy()
    assert np.allclose(distances[a, b], found["distance"])
    assert len(found) == 5 * len(silver) and not found.duplicated(["track_id", "similar_track_id"]).any()
    assert set(map(tuple, found.groupby("track_id")["similar_rank"].apply(sorted))) == {(1, 2, 3, 4, 5)}
    assert (found["distance"] <= fifth[a] + 1e-12).mean() > 0.95
