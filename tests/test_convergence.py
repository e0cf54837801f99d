"""Test that iterative jobs converge, and warn if they reach the iteration limit first."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from coaudience.convergence import NotConverged
from coaudience.models.embeddings import EMBEDDING_TOLERANCE
from coaudience.models.layout import LAYOUT_TOLERANCE
from coaudience.models.themes import THEME_TOLERANCE
from coaudience.plans import graph, models
from tests.helpers import rows

pytestmark = pytest.mark.filterwarnings("error::coaudience.convergence.NotConverged")


def run_at_default_and_half_tolerance(job, spark, data_dir, tolerance):
    """Return a job's sorted rows at its default tolerance and at half that tolerance."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(job, spark, data_dir, tolerance=t)
            for t in (tolerance, tolerance / 2)
        ]
    return (sorted(rows(future.result())) for future in futures)


def pairwise_distances(points):
    points = np.array(points)
    return np.linalg.norm(points[:, None] - points, axis=2).ravel()


def test_embeddings_are_stable_at_tighter_tolerance(spark, small_dir):
    runs = run_at_default_and_half_tolerance(
        models.community_embeddings, spark, small_dir, EMBEDDING_TOLERANCE
    )
    baseline, refined = (pairwise_distances([row[3] for row in run]) for run in runs)
    assert np.abs(baseline - refined).mean() < 0.05 * baseline.mean()


def test_layout_is_stable_at_tighter_tolerance(spark, small_dir):
    runs = run_at_default_and_half_tolerance(
        models.community_map_layout, spark, small_dir, LAYOUT_TOLERANCE
    )
    baseline, refined = (pairwise_distances([row[2:] for row in run]) for run in runs)
    assert np.abs(baseline - refined).mean() < 0.1 * baseline.mean()


def test_themes_are_stable_at_tighter_tolerance(spark, small_dir):
    runs = run_at_default_and_half_tolerance(
        models.audience_themes, spark, small_dir, THEME_TOLERANCE
    )
    baseline, refined = (
        np.array([row[3] for row in run if row[0] == "author"]) for run in runs
    )
    assert np.abs(baseline - refined).sum() / 2 < 0.05 * baseline.sum()


@pytest.mark.parametrize(
    "job",
    [
        graph.community_clusters,
        models.community_embeddings,
        models.community_map_layout,
        models.audience_themes,
        models.author_segments,
    ],
)
def test_warns_when_max_steps_is_reached(spark, medium_dir, job):
    with pytest.warns(NotConverged, match="in 1 steps"):
        assert not job(spark, medium_dir, max_steps=1).isEmpty()
