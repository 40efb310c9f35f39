"""Tests for spam synthesis, rebalancing, training and filtering. All message literals are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from sluicebox.operators import char_sampling, metrics, ordering
from sluicebox.operators.char_sampling import sample_texts
from sluicebox.operators.lookups import BROADCAST_BYTES_CONF
from sluicebox.operators.splits import filter_by_split, with_split
from sluicebox.operators.text_classifier import calibrate, fit_naive_bayes
from sluicebox.plans.messages import (
    classifiers,
    filtering,
    intake,
    queries,
    rebalancing,
    training,
)
from sluicebox.scratch import materialize
from sluicebox.sources.catalog import read_table, stream_table
from sluicebox.sources.tables import load_table
from sluicebox.streaming.runner import await_all
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    crash_after_write,
    deliver,
    frame,
    collect_rows,
    run_reference_sql,
)

TOKENS_SCHEMA = "msg_id bigint, label int, tokens array<string>"


@pytest.fixture(scope="module")
def raw(spark, tables):
    return read_table(spark, tables, "sms_messages")


@pytest.fixture(scope="module")
def lexicon(spark, tables):
    return read_table(spark, tables, "lexicon")


def compute_holdout_f1(rows: list[dict]) -> float:
    confusion = Counter(
        (row["label"], row["prediction"]) for row in rows if row["split_name"] == "test"
    )
    return (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    )


@pytest.mark.usefixtures("either_join")
def test_sampled_texts_follow_exact_model_distribution(spark):
    texts = ["abcabdabc", "abcab", "xbdy", "ab", "", "ca" * 70 + "b"]
    context_size = 2
    num_samples = 20_000
    windows = [
        (text[i : i + context_size], text[i + context_size])
        for text in texts
        for i in range(len(text) - context_size)
    ]
    transitions = defaultdict(Counter)
    for context, character in windows:
        for start in range(context_size + 1):
            transitions[context[start:]][character] += 1
    probs = {
        context: count / len(windows)
        for context, count in Counter(context for context, _ in windows).items()
    }
    for _ in range(3):
        extended_probs = {}
        for sample, prob in probs.items():
            next_char_counts = next(
                transitions[suffix]
                for suffix in (sample[-2:], sample[-1:], "")
                if suffix in transitions
            )
            extended_probs |= {
                sample + character: prob * count / next_char_counts.total()
                for character, count in next_char_counts.items()
            }
        probs = extended_probs

    corpus = frame(spark, "id int, text string", enumerate(texts))
    samples = collect_by_key(
        sample_texts(corpus, num_samples, 3, context_size), "draft_id"
    )
    observed_counts = Counter(row["draft"] for row in samples.values())
    assert (
        sorted(samples) == list(range(num_samples))
        and observed_counts.keys() <= probs.keys()
    )
    for sample, prob in probs.items():
        assert (
            abs(observed_counts[sample] - num_samples * prob)
            <= 4.5 * math.sqrt(num_samples * prob) + 2
        )
    assert_same_rows(
        sample_texts(corpus.repartition(3), num_samples, 3, context_size),
        list(samples.values()),
    )


def test_synthesis_gives_same_rows_with_and_without_broadcast(spark, tables, configure):
    tokens_df = queries.sms_clean_tokens(spark, tables)
    broadcast_result = collect_rows(rebalancing.synthesize_spam(tokens_df))
    configure(BROADCAST_BYTES_CONF, 150)
    assert_same_rows(rebalancing.synthesize_spam(tokens_df), broadcast_result)


def test_small_sample_from_large_model_materializes_windows_once(
    spark, configure, monkeypatch
):
    corpus = spark.range(1000).selectExpr("sha1(string(id % 900)) AS text")
    broadcast_result = collect_rows(sample_texts(corpus, 20, 3))
    materialized_counts = []

    def materialize_and_count(df):
        df = materialize(df)
        materialized_counts.append(df.count())
        return df

    configure(BROADCAST_BYTES_CONF, 20_000)
    for module in (char_sampling, ordering):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    assert_same_rows(sample_texts(corpus, 20, 3), broadcast_result)
    assert (
        materialized_counts[0] == 900 * 32
        and sum(materialized_counts) < 2.5 * materialized_counts[0]
    )


def test_synthesis_balances_class_counts(spark, tables):
    ham_count, spam_count = (
        row["messages"]
        for row in sorted(run_reference_sql(queries.sms_class_balance, tables), key=str)
    )
    synthetic = collect_by_key(
        queries.spam_synthesize_to_parity(spark, tables), "synthetic_id"
    )
    assert sorted(synthetic) == list(range(1, ham_count - spam_count + 1))
    transitions = defaultdict(set)
    for row in run_reference_sql(queries.spam_next_char_counts, tables):
        transitions[row["context"]].add(row["next_char"])
    for row in synthetic.values():
        assert row["label"] == 1 and row["tokens"] == [
            sample.replace(" ", "") for sample in row["drafts"]
        ]
        assert [len(sample) for sample in row["drafts"]] == [18] * 8
        for sample in row["drafts"]:
            assert sample[:8] in transitions
            for end in range(8, 18):
                suffixes = (sample[start:end] for start in range(end - 8, end + 1))
                assert sample[end] in next(
                    transitions[suffix] for suffix in suffixes if suffix in transitions
                )


def test_spam_too_short_for_context_window_yields_no_synthetic_rows(spark):
    tokens_df = frame(
        spark,
        TOKENS_SCHEMA,
        [(1, 1, ["win", "cash"]), (2, 0, ["long", "enough", "ham"])],
    )
    assert rebalancing.synthesize_spam(tokens_df).collect() == []


@pytest.mark.usefixtures("either_join")
def test_downsampling_drops_only_ham_consisting_of_spam_or_rare_tokens(spark):
    ham_tokens = [
        ["ok", "lunch"],
        ["ok", "win"],
        [],
        ["ok", "ok", "invented"],
        ["lunch"],
        ["ok"],
        ["ok"],
        ["ok"],
        ["ok"],
    ]
    spam_rows = [(20, 1, ["ok", "win"]), (None, 1, ["invented"])]
    tokens_df = frame(
        spark,
        TOKENS_SCHEMA,
        [*[(i, 0, tokens) for i, tokens in enumerate(ham_tokens)], *spam_rows],
    )
    for max_dropped, expected_dropped_ids in ((2, [1, 2]), (100, [1, 2, 4, 5])):
        result = rebalancing.downsample_ham(tokens_df, "msg_id", max_dropped)
        assert (
            sorted(row.msg_id for row in result.dropped_ids.collect())
            == expected_dropped_ids
        )
        assert_same_rows(
            result.kept,
            [
                row
                for row in collect_rows(tokens_df)
                if row["msg_id"] not in expected_dropped_ids
            ],
        )


def test_shuffled_export_preserves_all_rows(spark, tables):
    exported = collect_by_key(queries.sms_shuffle_export(spark, tables), "msg_id")
    assert sorted(row.pop("row_position") for row in exported.values()) == list(
        range(1, len(exported) + 1)
    )
    messages = collect_by_key(
        run_reference_sql(queries.sms_dedupe_encode, tables), "msg_id"
    )
    tokens_by_id = collect_by_key(
        run_reference_sql(queries.sms_clean_tokens, tables), "msg_id"
    )
    assert exported == {key: row | tokens_by_id[key] for key, row in messages.items()}


def test_rebalancing_adds_spam_and_drops_first_ham_in_shuffled_order(spark, tables):
    original_rows = collect_by_key(
        run_reference_sql(queries.sms_normalize_cased, tables), "msg_id"
    )
    result = collect_by_key(queries.sms_rebalance(spark, tables), "row_position")
    dropped_positions = set(range(1, len(original_rows) + 501)) - result.keys()
    assert len(dropped_positions) == min(
        1500, sum(row["label"] == 0 for row in original_rows.values()) // 2
    )
    assert len(result) == len(original_rows) + 500 - len(dropped_positions)
    assert max(dropped_positions) < min(
        position for position, row in result.items() if row["label"] == 0
    )
    synthetic_positions = [
        position for position, row in result.items() if row["msg_id"] is None
    ]
    assert len(synthetic_positions) == 500 and sum(
        synthetic_positions
    ) / 500 == pytest.approx((len(original_rows) + 500) / 2, rel=0.1)
    assert all(
        original_rows[row["msg_id"]].items() <= row.items()
        for row in result.values()
        if row["msg_id"] is not None
    )


def test_split_sizes_match_expected_proportions(spark):
    sizes = dict(
        with_split(spark.range(40_000), "id").groupBy("split_name").count().collect()
    )
    assert sizes == pytest.approx(
        {"train": 25_600, "validation": 6400, "test": 8000}, abs=2.5 * 200
    )


def test_metrics_match_hand_computed_values(spark):
    scored = frame(
        spark,
        "label int, probability double",
        zip([0, 0, 0, 1, 1], [0.1, 0.5, 0.7, 0.9, 0.0]),
    )
    evaluation = metrics.evaluate(scored)
    assert evaluation.first() == (
        5,
        1,
        1,
        2,
        1,
        0.6,
        pytest.approx(-math.log(0.9 * 0.5 * 0.3 * 0.9 * 1e-7) / 5),
    )
    report = {
        line: values for line, *values in metrics.class_report(evaluation).collect()
    }
    expected = {
        "0": (2 / 3, 3),
        "1": (0.5, 2),
        "accuracy": (0.6, 5),
        "macro avg": (7 / 12, 5),
        "weighted avg": (0.6, 5),
    }
    assert report == {
        line: pytest.approx([score] * 3 + [support])
        for line, (score, support) in expected.items()
    }
    assert {
        row[1:]
        for row in metrics.class_report(metrics.evaluate(scored.limit(0))).collect()
    } == {(0, 0, 0, 0)}


def test_plain_classifier_detects_holdout_spam_and_reports_metrics(
    spark, tmp_path, raw, lexicon
):
    predictions = collect_rows(training.train_plain(raw, lexicon, str(tmp_path)))
    assert all(
        0 <= row["probability"] <= 1 and row["prediction"] == (row["probability"] > 0.5)
        for row in predictions
    )
    assert compute_holdout_f1(predictions) >= 0.7
    report = collect_by_key(
        load_table(spark, f"{tmp_path}/test_class_report"), "report_line"
    )
    assert report["1"]["f1_score"] == pytest.approx(compute_holdout_f1(predictions))
    test_metrics = load_table(spark, f"{tmp_path}/test_metrics").first()
    assert report["accuracy"]["f1_score"] == pytest.approx(test_metrics.accuracy)


def test_rebalanced_classifier_resamples_only_training_set(
    spark, tmp_path, raw, lexicon
):
    predictions = collect_rows(training.train_rebalanced(raw, lexicon, str(tmp_path)))
    assert compute_holdout_f1(predictions) >= 0.7
    rescored = classifiers.Classifier.load(spark, f"{tmp_path}/model").score(
        intake.deduplicate_messages(raw)
    )
    expected_probs = {row["msg_id"]: row["probability"] for row in predictions}
    assert dict(rescored.select("msg_id", "probability").collect()) == expected_probs
    train_counts = Counter(
        row["label"] for row in predictions if row["split_name"] == "train"
    )
    dropped_count = min(1500, train_counts[0] // 2)
    assert [
        (row["label"], row["split_name"]) for row in predictions if row["dropped"]
    ] == [(0, "train")] * dropped_count
    assert load_table(spark, f"{tmp_path}/class_counts").collect() == [
        ("before synthesis", train_counts[0], train_counts[1], 0),
        ("after synthesis", train_counts[0], train_counts[1] + 500, 0),
        (
            "after dropping",
            train_counts[0] - dropped_count,
            train_counts[1] + 500,
            dropped_count,
        ),
    ]


def test_version_comparison_matches_reloaded_models_on_raw_text(
    spark, tables, tmp_path, raw, lexicon
):
    comparison = training.compare_versions(raw, lexicon, str(tmp_path)).collect()
    test_df = filter_by_split(
        with_split(intake.deduplicate_messages(raw), "msg_id"), "test"
    )
    records = test_df.selectExpr(
        "msg_id AS file_id", "1 AS record_no", "if(label = 1, 'spam', 'ham')", "message"
    )
    records = records.toDF("file_id", "record_no", "label_name", "message")
    scored = collect_rows(
        classifiers.classify_records(
            records, training.get_version_folders(str(tmp_path)), str(tmp_path)
        )
    )
    assert len(comparison) == 4 and len(scored) == 2 * test_df.count()
    for (
        version,
        label,
        support,
        predicted_count,
        correct_count,
        _,
        _,
        f1_score,
    ) in comparison:
        pairs = [
            (row["label"], row["prediction"])
            for row in scored
            if row["model_version"] == version
        ]
        y_true, y_pred = zip(*pairs)
        assert (support, predicted_count) == (y_true.count(label), y_pred.count(label))
        assert correct_count == pairs.count((label, label))
        assert (
            f1_score == pytest.approx(2 * correct_count / (support + predicted_count))
            and f1_score >= 0.7
        )


def test_sequence_classifier_detects_spam_and_is_sensitive_to_word_order(spark, tables):
    predictions = collect_rows(queries.sms_sequence_classifier(spark, tables))
    prob_changed = [
        abs(row["probability"] - row["reversed_probability"]) > 1e-6
        for row in predictions
        if row["label"]
    ]
    assert (
        compute_holdout_f1(predictions) >= 0.7
        and sum(prob_changed) >= len(prob_changed) / 10
    )


def test_sequence_classifier_separates_classes_differing_only_in_word_order(
    spark, tmp_path, lexicon
):
    rng, rows = random.Random(0), []
    for msg_id in range(2500):
        label_name, bigram = (
            ("spam", "1111 2222") if msg_id % 7 == 0 else ("ham", "2222 1111")
        )
        words = [str(int(rng.paretovariate(0.4)) % 1000) for _ in range(12)]
        words.insert(rng.randrange(13), bigram)
        rows.append((msg_id, label_name, " ".join(words)))
    raw_df = frame(spark, "msg_id bigint, v1 string, v2 string", rows)
    predictions = collect_rows(
        training.train_sequence(raw_df, lexicon.limit(10), str(tmp_path))
    )
    assert compute_holdout_f1(predictions) > 0.95
    assert sum(
        (row["reversed_probability"] > 0.5) != row["label"] for row in predictions
    ) > 0.95 * len(rows)


def test_training_reduces_loss_and_ignores_validation_labels(spark, tables):
    tokens_df = queries.sms_clean_tokens(spark, tables)
    history = collect_rows(
        training.compute_training_history(tokens_df).orderBy("epoch")
    )
    assert [row["epoch"] for row in history] == list(range(1, 11))
    assert history[-1]["train_loss"] < history[0]["train_loss"] / 2
    assert history[-1]["validation_accuracy"] > 0.92

    flipped_label = when(col("split_name") == "train", col("label")).otherwise(
        1 - col("label")
    )
    flipped_history = training.compute_training_history(
        with_split(tokens_df, "msg_id").withColumn("label", flipped_label), epochs=2
    )
    assert [
        row.train_loss for row in flipped_history.orderBy("epoch").collect()
    ] == pytest.approx([row["train_loss"] for row in history[:2]])


@pytest.mark.parametrize("labels", [[], [0, 0, 0]])
def test_training_set_without_spam_yields_valid_probabilities(spark, labels):
    train_df = frame(
        spark, TOKENS_SCHEMA, [(i, label, ["hello"]) for i, label in enumerate(labels)]
    )
    model = calibrate(fit_naive_bayes(train_df), train_df.limit(0))
    scored = model.with_predictions(
        frame(
            spark,
            TOKENS_SCHEMA,
            [(1, None, ["hello"]), (2, None, []), (3, None, ["new"])],
        )
    )
    assert all(0 <= row.probability <= 0.5 for row in scored.collect())
    assert training.classify_by_mean_vector(train_df).filter(
        "probability BETWEEN 0 AND 0.5"
    ).count() == len(labels)


def test_calibration_reduces_loss_and_synthetic_tokens_preserve_accuracy(spark, tables):
    tokens_df = with_split(queries.sms_clean_tokens(spark, tables), "msg_id")
    original_df = filter_by_split(tokens_df, "train").select("label", "tokens")
    synthetic_df = spark.range(500).selectExpr(
        "1", "transform(sequence(1, 20), i -> concat_ws('x', id, i))"
    )

    def fit_and_evaluate(train_df) -> list:
        base_model = fit_naive_bayes(train_df)
        models = base_model, calibrate(
            base_model, filter_by_split(tokens_df, "validation")
        )
        return [
            metrics.evaluate(
                model.with_predictions(filter_by_split(tokens_df, "test"))
            ).first()
            for model in models
        ]

    baseline, calibrated = fit_and_evaluate(original_df)
    augmented, augmented_calibrated = fit_and_evaluate(original_df.union(synthetic_df))
    assert (
        calibrated.log_loss < baseline.log_loss
        and augmented_calibrated.log_loss < augmented.log_loss
    )
    assert baseline.accuracy - 0.02 < min(
        calibrated.accuracy, augmented.accuracy, augmented_calibrated.accuracy
    )


def test_mean_word_vector_classifier_detects_holdout_spam(spark, tables):
    assert (
        compute_holdout_f1(
            collect_rows(
                training.classify_by_mean_vector(
                    queries.sms_clean_tokens(spark, tables)
                )
            )
        )
        >= 0.7
    )


def test_saved_filter_stream_scores_match_batch_scores(spark, tmp_path, raw, lexicon):
    filtering.train_spam_filter(raw, lexicon, str(tmp_path / "filter"))
    batch_scores = collect_by_key(
        filtering.score_messages(
            raw, str(tmp_path / "filter"), str(tmp_path / "scored")
        ),
        "msg_id",
    )
    assert len(batch_scores) == raw.dropna(subset="v2").count()
    assert compute_holdout_f1(list(batch_scores.values())) >= 0.7

    spam_filter = filtering.SpamFilter(spark, str(tmp_path / "filter"))
    router = filtering.MessageRouter(spark, str(tmp_path / "routes"), spam_filter)

    def run_stream() -> None:
        await_all(
            router.start(
                stream_table(spark, str(tmp_path), "sms_messages", bytes_per_batch=1)
            )
        )

    for batch_df in raw.randomSplit([1.0, 1.0], seed=1):
        deliver(batch_df, tmp_path / "sms_messages.parquet")
    crash_after_write(router.routes["inbox"], run_stream)
    run_stream()
    routed = {
        key: (row["probability"], row["route"])
        for key, row in collect_by_key(router.routed(), "msg_id").items()
    }
    assert routed == {
        key: (row["probability"], ("inbox", "spam")[row["prediction"]])
        for key, row in batch_scores.items()
    }
