"""Test the isolation forest and PCA against NumPy reference implementations."""

import math

import numpy as np
import pytest

from sluicebox.operators.components import FeatureSpace
from sluicebox.operators.isolation_forest import (
    default_tree_count,
    fit_forest,
    with_isolation_scores,
)
from tests.helpers import assert_same_rows, collect_by_key, frame, collect_rows

FEATURES = ["x", "y", "flat"]


def points(spark, values):
    return frame(
        spark,
        "id bigint, x double, y double, flat double",
        [(i, *xy, 0.1) for i, xy in enumerate(values)],
    )


@pytest.fixture(scope="module")
def cloud(spark):
    """Return a DataFrame of correlated points followed by three outliers."""
    inliers = np.random.default_rng(0).normal(size=(1200, 2)) @ [[1, 0.5], [0, 1]]
    return points(spark, [*inliers.tolist(), (9.0, -9.0), (-9.0, 9.0), (12.0, 12.0)])


@pytest.fixture(scope="module")
def nodes(cloud):
    return fit_forest(cloud, FEATURES, ["id"]).cache()


def compute_average_path_length(num_rows: int) -> float:
    return (
        num_rows - 1
        if num_rows <= 2
        else 2 * (math.log(num_rows - 1) + 0.5772156649) - 2 * (num_rows - 1) / num_rows
    )


def test_trees_are_well_formed(nodes):
    forest = {(node["tree_id"], node["node_id"]): node for node in collect_rows(nodes)}
    assert [forest[tree_id, 1]["sample_rows"] for tree_id in range(100)] == [256] * 100
    for (tree_id, node_id), node in forest.items():
        children = [
            forest[tree_id, child_id]
            for child_id in (2 * node_id, 2 * node_id + 1)
            if (tree_id, child_id) in forest
        ]
        assert node["depth"] == node_id.bit_length() - 1 and node["sample_rows"] > 0
        if node["feature"] is None:
            assert not children and node["threshold"] is None
            assert node["depth"] == 8 or node["sample_rows"] == 1
        else:
            assert node["feature"] != "flat" and len(children) == 2
            assert (
                sum(child["sample_rows"] for child in children) == node["sample_rows"]
            )


def test_forest_is_independent_of_partitioning(cloud, nodes):
    assert_same_rows(
        fit_forest(cloud.repartition(7), FEATURES, ["id"]), nodes, tolerance=0
    )


def test_scores_match_reference_tree_traversal(cloud, nodes):
    forest = {(node["tree_id"], node["node_id"]): node for node in collect_rows(nodes)}

    def compute_path_length(row: dict, tree_id: int) -> float:
        node = forest[tree_id, 1]
        while node["feature"]:
            node = forest[
                tree_id,
                2 * node["node_id"] + (row[node["feature"]] > node["threshold"]),
            ]
        return node["depth"] + compute_average_path_length(node["sample_rows"])

    scored_rows = sorted(
        collect_rows(with_isolation_scores(cloud, nodes, FEATURES)),
        key=lambda row: -row["isolation_score"],
    )
    for row in scored_rows:
        mean_path_length = np.mean(
            [compute_path_length(row, tree_id) for tree_id in range(100)]
        )
        assert row["isolation_score"] == pytest.approx(
            2 ** (-mean_path_length / compute_average_path_length(256))
        )
    assert {row["id"] for row in scored_rows[:3]} == {1200, 1201, 1202}


def test_different_seeds_give_distinct_but_correlated_scores(cloud, nodes):
    forests = nodes, fit_forest(cloud, FEATURES, ["id"], seed=7)
    baseline_scores, reseeded_scores = (
        with_isolation_scores(cloud, forest, FEATURES).toArrow()["isolation_score"]
        for forest in forests
    )
    assert 0.95 < np.corrcoef(baseline_scores, reseeded_scores)[0, 1] < 1


def test_each_tree_samples_a_large_table_uniformly(spark):
    df = spark.range(200_000).selectExpr("id", "double(id >= 150000) AS late")
    right_child_sizes = [
        node["sample_rows"]
        for node in collect_rows(fit_forest(df, ["late"], ["id"]).where("node_id = 3"))
    ]
    assert np.mean(right_child_sizes) == pytest.approx(64, abs=3)
    assert np.std(right_child_sizes) == pytest.approx(
        (256 * 0.25 * 0.75) ** 0.5, rel=0.3
    )


def test_default_tree_count_depends_on_row_count():
    assert [default_tree_count(num_rows, 6) for num_rows in (1, 499, 500)] == [
        26,
        1022,
        100,
    ]


@pytest.mark.parametrize(
    "values", [[], [(1.0, 2.0)], [(1.0, 2.0)] * 5, [(1.0, 2.0), (3.0, 4.0)]]
)
def test_degenerate_inputs_score_one_half(spark, values):
    df = points(spark, values)
    scored_df = with_isolation_scores(df, fit_forest(df, FEATURES, ["id"]), FEATURES)
    assert [row["isolation_score"] for row in collect_rows(scored_df)] == pytest.approx(
        [0.5] * len(values)
    )


def test_pca_matches_numpy_svd(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)) + 1e6
    df = frame(
        spark,
        "id int, a double, b double, c double, d double",
        [(i, *row) for i, row in enumerate(data)],
    )
    feature_space = FeatureSpace.measure(df, list("abcd"))

    scaled = (data - data.mean(axis=0)) / data.std(axis=0)
    _, singular_values, directions = np.linalg.svd(scaled, full_matrices=False)
    directions *= np.sign(directions[range(4), np.abs(directions).argmax(axis=1)])[
        :, None
    ]
    coordinates = (
        df.orderBy("id").select(*feature_space.coordinates(3).values()).collect()
    )
    assert np.array(coordinates) == pytest.approx(scaled @ directions[:3].T, abs=1e-6)
    components = (
        feature_space.components(spark, 3)
        .orderBy("component", "feature")
        .toArrow()
        .to_pandas()
    )
    assert components.loading.to_numpy() == pytest.approx(
        directions[:3].ravel(), abs=1e-6
    )
    assert components.explained_variance[::4].to_numpy() == pytest.approx(
        singular_values[:3] ** 2 / 399
    )
    assert components.explained_ratio[::4].to_numpy() == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )


def test_constant_feature_is_standardized_to_zero(cloud):
    repartitioned_df = cloud.repartition(7)
    standardized_df = repartitioned_df.withColumns(
        FeatureSpace.measure(repartitioned_df, FEATURES).standardized()
    )
    assert {row["flat"] for row in collect_by_key(standardized_df, "id").values()} == {
        0.0
    }


def test_single_row_has_no_components_and_projects_to_origin(spark):
    single_row_df = points(spark, [(3.0, 4.0)])
    feature_space = FeatureSpace.measure(single_row_df, FEATURES)
    assert feature_space.components(spark, 3).count() == 0
    assert single_row_df.select(*feature_space.coordinates(3).values()).collect() == [
        (0.0, 0.0, 0.0)
    ]
