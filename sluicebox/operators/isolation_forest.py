"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): rows isolated by few random splits are anomalous.

Each tree is fit on a fixed-size sample, so the forest stays small regardless of table size. Spark draws the
samples, each tree is fit within one task, and scoring is a single pass without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pandas_udf, struct, when

from sluicebox.functions.draws import DEFAULT_SEED, uniform
from sluicebox.operators.ordering import top_n_rows

NODE_SCHEMA = "tree_id int, node_id int, depth int, feature string, threshold double, sample_rows int"
ROWS_PER_TREE = 256
# With at most 511 nodes per tree, this keeps the broadcast forest under 64 MB.
MAX_TREES = 4096

_MIN_FEATURE_RANGE = 1e-7
_EULER_GAMMA = 0.5772156649


def default_tree_count(num_rows: int, num_features: int) -> int:
    """Return the default number of trees: 100, or four per feature plus two per row for under 500 rows."""
    return 100 if num_rows >= 500 else 4 * num_features + 2 * num_rows


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    num_trees: int | None = None,
    seed: int = DEFAULT_SEED,
    size: int | None = None,
) -> DataFrame:
    """Fit a forest on non-null ``features`` and return its nodes. ``keys`` uniquely identify a row.

    The root has ``node_id`` 1. Rows at or below the threshold of node k go to 2k, the others to 2k + 1.
    Leaves have a null feature. ``df`` is scanned once, plus a count unless ``size`` provides the row count.
    """
    size = df.count() if size is None else size
    num_trees = num_trees or default_tree_count(size, len(features))
    if num_trees > MAX_TREES:
        raise ValueError(f"A forest has at most {MAX_TREES} trees, not {num_trees}")
    feature_cols = list(features)

    def fit_tree(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(key[0])
        rng = np.random.default_rng([seed, 1, tree_id])
        nodes = _grow_tree(sample[feature_cols].to_numpy(np.float64), feature_cols, rng)
        return pd.DataFrame([(tree_id, *node) for node in nodes])

    samples_df = _sample_rows_per_tree(df, feature_cols, keys, size, num_trees, seed)
    num_partitions = min(num_trees, df.sparkSession.sparkContext.defaultParallelism)
    return (
        samples_df.repartition(num_partitions, "tree_id")
        .groupBy("tree_id")
        .applyInPandas(fit_tree, NODE_SCHEMA)
    )


def with_isolation_scores(
    df: DataFrame, nodes_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``isolation_score``: near 1 for outliers, 0.5 or less for inliers."""
    forest = nodes_df.toArrow().to_pandas()
    rows_per_tree = forest.sample_rows.max() if len(forest) else 0
    if rows_per_tree <= 1:
        return df.withColumn("isolation_score", lit(0.5))
    broadcast_forest = df.sparkSession.sparkContext.broadcast(
        _to_complete_tree_arrays(forest, features)
    )

    @pandas_udf("double")
    def mean_path_length(points: pd.DataFrame) -> pd.Series:
        return pd.Series(
            _mean_path_lengths(points.to_numpy(np.float64), *broadcast_forest.value)
        )

    expected_length = float(_expected_path_length(rows_per_tree))
    return df.withColumn(
        "isolation_score",
        F.pow(2.0, -mean_path_length(struct(*features)) / expected_length),
    )


def flag_anomalies(scored_df: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``score`` (isolation score minus the threshold) and ``anomaly`` (-1 if ``score`` is positive, else 1)."""
    score = col("isolation_score") - (0.5 if threshold is None else threshold)
    return scored_df.withColumns(
        {"score": score, "anomaly": when(score > 0, -1).otherwise(1)}
    )


def _sample_rows_per_tree(
    df: DataFrame,
    features: list[str],
    keys: Sequence[str],
    size: int,
    num_trees: int,
    seed: int,
) -> DataFrame:
    """Draw an independent uniform sample without replacement for each ``tree_id``, in a single scan.

    Each tree samples its own row indices. The mapping from index to row is arbitrary, so the distinct
    sampled indices are assigned to the first rows of a random ordering.
    """
    rng = np.random.default_rng([seed, 0])
    sample_size = min(ROWS_PER_TREE, size)
    row_indices = np.concatenate(
        [rng.choice(size, sample_size, replace=False) for _ in range(num_trees)]
    )
    unique_indices, ranks = np.unique(row_indices, return_inverse=True)
    assignments = pa.table(
        {
            "tree_id": np.arange(num_trees, dtype=np.int32).repeat(sample_size),
            "_place": ranks + 1,
        }
    )

    # Prefilter to about twice the required rows to avoid a large top-k in every task.
    fraction = (2 * len(unique_indices) + 100) / max(size, 1)
    sampled_df = df.select(
        *features, uniform("forest", seed, *keys).alias("_draw")
    ).where(col("_draw") < fraction)
    ranked_df = top_n_rows(
        sampled_df, ["_draw", *features], len(unique_indices), "_place"
    )
    return ranked_df.join(
        broadcast(df.sparkSession.createDataFrame(assignments)), "_place"
    ).drop("_place", "_draw")


def _grow_tree(
    sample: np.ndarray, features: list[str], rng: np.random.Generator
) -> Iterator[tuple]:
    max_depth = math.ceil(math.log2(len(sample)))
    stack = [(1, 0, sample)]
    while stack:
        node_id, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_axes = np.flatnonzero(high - low > _MIN_FEATURE_RANGE)
        if depth == max_depth or not len(splittable_axes):
            yield node_id, depth, None, None, len(points)
            continue
        axis = splittable_axes[rng.integers(len(splittable_axes))]
        threshold = min(
            rng.uniform(low[axis], high[axis]), np.nextafter(high[axis], -np.inf)
        )
        yield node_id, depth, features[axis], threshold, len(points)
        right_mask = points[:, axis] > threshold
        stack += [
            (2 * node_id, depth + 1, points[~right_mask]),
            (2 * node_id + 1, depth + 1, points[right_mask]),
        ]


def _expected_path_length(num_rows: np.ndarray) -> np.ndarray:
    """Return the expected path length needed to isolate a row in a tree fit on ``num_rows`` rows."""
    num_rows = np.asarray(num_rows, np.float64)
    estimate = (
        2 * (np.log(np.maximum(num_rows - 1, 1)) + _EULER_GAMMA)
        - 2 * (num_rows - 1) / num_rows
    )
    return np.where(num_rows > 2, estimate, num_rows - 1)


def _to_complete_tree_arrays(
    forest: pd.DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return split axes, thresholds and path lengths as arrays indexed by tree and node id.

    Leaves are padded to full depth with left children, so traversal is branchless and takes a fixed number of steps.
    """
    max_depth = int(forest.depth.max())
    shape = (forest.tree_id.max() + 1, 2 ** (max_depth + 1))
    axes = np.zeros(shape, np.intp)
    thresholds = np.full(shape, np.inf)
    path_lengths = np.zeros(shape)
    splits = forest[forest.feature.notna()]
    leaves = forest[forest.feature.isna()]
    axes[splits.tree_id, splits.node_id] = [
        features.index(name) for name in splits.feature
    ]
    thresholds[splits.tree_id, splits.node_id] = splits.threshold
    padded_leaf_ids = leaves.node_id * 2 ** (max_depth - leaves.depth)
    path_lengths[leaves.tree_id, padded_leaf_ids] = (
        leaves.depth + _expected_path_length(leaves.sample_rows)
    )
    return axes, thresholds, path_lengths


def _mean_path_lengths(
    points: np.ndarray, axes: np.ndarray, thresholds: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    max_depth = int(math.log2(axes.shape[1])) - 1
    flat_values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    total = np.zeros(len(points))
    for tree_axes, tree_thresholds, tree_lengths in zip(axes, thresholds, lengths):
        node = np.ones(len(points), np.intp)
        for _ in range(max_depth):
            node = 2 * node + (
                flat_values.take(row_offsets + tree_axes.take(node))
                > tree_thresholds.take(node)
            )
        total += tree_lengths.take(node)
    return total / len(axes)
