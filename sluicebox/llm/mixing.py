"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé 2004).

All documents in a source have the same expected number of copies. The integer part is guaranteed, and the fractional
part is an inclusion probability. Independent sampling would miss the target because of its variance. Instead, the
probabilities follow a random walk that preserves the expected word and document counts, until all but a few are
0 or 1. Groups of bounded size are processed in parallel, and their undecided units are regrouped for the next round.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count, product
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sluicebox.functions.draws import DEFAULT_SEED, random_key
from sluicebox.llm.copies import apply_copy_counts, repeat_rows
from sluicebox.operators.lookups import Lookup
from sluicebox.operators.ordering import with_row_number
from sluicebox.scratch import materialize

Weights = Sequence[float] | Mapping[str | None, float]

_NUM_CONSTRAINTS = 2
_LANDING_SIZE = 8
_ROUNDING_TOLERANCE = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights = (5, 2, 1),
    budget_ratio: float = 1.5,
    max_repeats: int = 2,
    group_size: int = 512,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the ``copies`` of each document so that the word count of each ``source`` is close to its target.

    A budget of ``budget_ratio`` times the total word count is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the other sources. ``weights`` is either
    a mapping from source to weight (0 if missing), or a list cycled over the sources in code point order, nulls last.

    The plan has one row per distinct (``doc_id``, ``source``, text), with its input row count in ``rows``; any of the
    three may be null. The result is independent of row order and partitioning.
    """
    if group_size <= 2 * _NUM_CONSTRAINTS:
        raise ValueError(f"group_size must exceed {2 * _NUM_CONSTRAINTS}")
    word_count = regexp_count(
        coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+")
    ).cast("bigint")
    units = docs.groupBy(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        word_count.alias("size"),
    )
    units = materialize(units.agg(F.count("*").alias("rows")))
    source_aggs = expr("sum(size * rows)").alias("source_size"), ceil(
        F.count("*") / group_size
    ).alias("groups")
    sources = _with_targets(
        units.groupBy("source").agg(*source_aggs), weights, budget_ratio, max_repeats
    )

    # Wrap the join key in a struct to make the join null-safe.
    stratum = struct("source").alias("stratum")
    targets = Lookup(
        sources.select(stratum, "source_size", "target", "groups"), ["stratum"]
    )
    expected_copies = col("rows") * coalesce(
        try_divide("target", "source_size"), lit(0.0)
    )
    pending = targets.attach(units.select("*", stratum), "inner").drop("stratum")
    pending = pending.withColumns(
        {
            "copies": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
        }
    )

    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided = [pending.filter(~is_undecided)]
    max_groups = sources.agg(F.max("groups")).first()[0] or 1
    for iteration in count():
        sampling_key = random_key(
            f"mix {iteration}", seed, "doc_id", "source", "text_hash"
        )
        bucketed = pending.filter(is_undecided).withColumns(
            {"draw": sampling_key, "group": pmod(sampling_key, "groups")}
        )
        balanced = bucketed.groupBy("source", "group").applyInArrow(
            _balance_sample, bucketed.schema
        )
        pending = materialize(balanced.drop("draw", "group"))
        decided.append(pending.filter(~is_undecided))
        if max_groups == 1:
            break
        max_groups = math.ceil(_NUM_CONSTRAINTS * max_groups / group_size)
        pending = pending.withColumn(
            "groups", ceil(_NUM_CONSTRAINTS * col("groups") / group_size)
        )
    plan = reduce(DataFrame.unionByName, decided)
    return plan.withColumn("copies", col("copies") + col("chance").cast("bigint")).drop(
        "chance", "groups"
    )


def mix_report(plan: DataFrame) -> DataFrame:
    """Report ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per input row.

    ``size`` is the word count (0 for null text), and ``taken`` is the word count across all copies of the row. Copies
    are distributed evenly among duplicate rows.
    """
    unique_rows = plan.filter("rows = 1").withColumn("row", lit(0))
    report = unique_rows.unionByName(
        repeat_rows(plan.filter("rows > 1"), "rows", "row")
    )
    report = report.withColumn("copies", expr("(copies + row) DIV rows")).withColumn(
        "taken", expr("copies * size")
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document in the plan according to its copy count, leaving its columns unchanged."""
    join_key = struct("doc_id", "source", xxhash64("text").alias("text_hash"))
    return apply_copy_counts(
        docs, join_key, plan.withColumn("key", struct("doc_id", "source", "text_hash"))
    )


def run_flight_phase(
    probs: list[float], sizes: Sequence[int], max_undecided: int, rng: Random
) -> None:
    """Move the inclusion probabilities ``probs`` to 0 or 1 in place, until at most ``max_undecided`` are fractional.

    Preserves their sum, their sum weighted by ``sizes``, and the expectation of each. Each step updates three
    documents along a direction that preserves both sums: the cross product of their sizes with (1, 1, 1).
    """
    active = []
    for next_unit in range(len(probs)):
        if len(active) + len(probs) - next_unit <= max_undecided:
            return
        active.append(next_unit)
        if len(active) <= _NUM_CONSTRAINTS:
            continue
        a, b, c = (sizes[unit] for unit in active)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        step_bounds = [
            (-probs[unit] / coef, (1 - probs[unit]) / coef)
            for unit, coef in zip(active, direction)
            if coef
        ]
        min_step = max(map(min, step_bounds))
        max_step = min(map(max, step_bounds))
        step = min_step if rng.random() * (max_step - min_step) < max_step else max_step
        for unit, coef in zip(active, direction):
            prob = probs[unit] + step * coef
            probs[unit] = (
                prob
                if _ROUNDING_TOLERANCE < prob < 1 - _ROUNDING_TOLERANCE
                else float(round(prob))
            )
        active = [unit for unit in active if 0 < probs[unit] < 1]


def run_landing_phase(probs: list[float], sizes: Sequence[int]) -> None:
    """Round the remaining fractional probabilities in place.

    Chooses the rounding with the smallest word count error among those with a document count error of at most one.
    """
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]
    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    errors = roundings - [probs[unit] for unit in undecided]
    doc_errors = np.abs(errors.sum(axis=1))
    word_errors = np.abs(errors @ [sizes[unit] for unit in undecided])
    for unit, prob in zip(
        undecided,
        roundings[
            np.lexsort((doc_errors, word_errors, doc_errors > 1 + _ROUNDING_TOLERANCE))[
                0
            ]
        ],
    ):
        probs[unit] = prob


def _balance_sample(units: pa.Table) -> pa.Table:
    units = units.sort_by("draw")
    probs = units["chance"].to_pylist()
    sizes = units["size"].to_pylist()
    is_final_round = units["groups"][0].as_py() == 1
    run_flight_phase(
        probs,
        sizes,
        _LANDING_SIZE if is_final_round else _NUM_CONSTRAINTS,
        Random(units["draw"][0].as_py()),
    )
    if is_final_round:
        run_landing_phase(probs, sizes)
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probs, pa.float64())
    )


def _with_targets(
    sources: DataFrame, weights: Weights, budget_ratio: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    sources = with_row_number(
        sources, [asc_nulls_last("source")], "position"
    ).withColumn("weight", _source_weight(weights))
    size = col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_repeats * size <= words_per_weight * weight
        sums = (
            F.sum(size),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")),
        )
        total_size, capped_size, uncapped_weight = (
            float(value or 0) for value in sources.agg(*sums).first()
        )
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (
                    budget_ratio * total_size - max_repeats * capped_size
                )
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(max_repeats * size, words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return lit([float(weight) for weight in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
