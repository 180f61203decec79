"""Properties of the arithmetic that runs inside a task, on generated points."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cellarscope.operators.kernels import init_kmeans_plus_plus, fit_groups, nearest
from tests.support import brute_force
from tests.support.checks import assert_converged, mean_split_inertia

# Few distinct values, so that copies, ties and outliers are common.
VALUE_STRATEGY = st.sampled_from([-3.0, 0.0, 0.5, 1.0, 2.0, 7.0, 40.0, 5000.0])
POINTS_STRATEGY = arrays(
    float, st.tuples(st.integers(1, 40), st.just(3)), elements=VALUE_STRATEGY
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(POINTS_STRATEGY, POINTS_STRATEGY)
def test_nearest_equals_brute_force_on_ties_too(points, centers):
    np.testing.assert_array_equal(
        nearest(points, centers), brute_force.assign(points, centers)
    )


@deterministic_settings
@given(POINTS_STRATEGY, st.integers(1, 7))
def test_a_draw_takes_distinct_points_whatever_their_order(points, k):
    weights = np.ones(len(points))
    distinct = np.unique(points, axis=0)
    centers = init_kmeans_plus_plus(points, weights, k, seed=1, draws=1)
    assert len(centers) == len(np.unique(centers, axis=0)) == min(k, len(distinct))
    assert not nearest(centers, points)[1].any()
    np.testing.assert_array_equal(
        init_kmeans_plus_plus(points[::-1], weights, k, 1, 1), centers
    )


@deterministic_settings
@given(POINTS_STRATEGY)
def test_a_chosen_start_never_divides_worse_than_a_cut_of_the_widest_feature(points):
    points = points * [1, 1.0625, 1.1875]
    centers = init_kmeans_plus_plus(points, np.ones(len(points)), 2, seed=1, draws=2)
    cut = mean_split_inertia(points, points[:, points.var(axis=0).argmax()])
    assert brute_force.inertia(points, nearest(points, centers)[0]) <= cut * (1 + 1e-9)


@deterministic_settings
@given(st.lists(POINTS_STRATEGY, min_size=1, max_size=6))
def test_groups_in_one_batch_do_not_affect_each_other(groups):
    sizes = np.array([len(group) for group in groups])
    for group, centers, filled in zip(
        groups, *fit_groups(np.vstack(groups), sizes, 2, 20, 1e-4)
    ):
        assert_converged(group, centers[filled], k=2, max_gain=1e-3)
        (alone,), _ = fit_groups(group, np.array([len(group)]), 2, 20, 1e-4)
        np.testing.assert_array_equal(centers, alone)
