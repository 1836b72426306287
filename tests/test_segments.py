"""k-means segments: one segment per account, reproducible for a fixed seed."""

from __future__ import annotations


from feedlens import jobs


def test_every_account_gets_one_segment(spark, small_dir):
    seg = jobs.user_segments_kmeans(spark, small_dir)
    users = jobs.load_users(spark, small_dir)
    assert seg.count() == users.count()
    assert seg.select("user_id").distinct().count() == users.count()
    values = {r.segment for r in seg.select("segment").distinct().collect()}
    assert values <= set(range(5)) and len(values) > 1


def test_segments_are_reproducible(spark, small_dir):
    first = {(r.user_id, r.segment) for r in jobs.user_segments_kmeans(spark, small_dir).select("user_id", "segment").collect()}
    second = {(r.user_id, r.segment) for r in jobs.user_segments_kmeans(spark, small_dir).select("user_id", "segment").collect()}
    assert first == second


def test_segments_are_a_k_means_fixed_point(spark, small_dir):
    # Rebuild the scaled features from the reported profile, take each segment's mean as its
    # centre, and check by brute force that every account lies nearest its own centre.
    import numpy as np

    from feedlens.plans.segments import FEATURES

    rows = jobs.user_segments_kmeans(spark, small_dir).collect()
    raw = np.log1p(np.array([[float(r[c]) for c in FEATURES] for r in rows]))
    std = raw.std(axis=0, ddof=1)
    scaled = np.where(std > 0, (raw - raw.mean(axis=0)) / np.where(std > 0, std, 1.0), 0.0)
    segment = np.array([r.segment for r in rows])
    reported = np.array([r.distance for r in rows])
    labels = sorted(set(segment))
    centres = np.array([scaled[segment == s].mean(axis=0) for s in labels])
    gaps = np.sqrt(((scaled[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    own = gaps[np.arange(len(rows)), [labels.index(s) for s in segment]]
    assert np.allclose(own, reported, atol=1e-2)
    assert (own <= gaps.min(axis=1) + 1e-2).all()
