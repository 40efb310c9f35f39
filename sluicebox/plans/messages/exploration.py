"""Exploratory data analysis of ham and spam messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, length

from sluicebox.functions import text
from sluicebox.operators import profiles
from sluicebox.operators.ordering import top_n_rows
from sluicebox.operators.quantiles import estimate_quantiles
from sluicebox.plans.messages import intake
from sluicebox.sources.tables import save_table, save_tables

FEATURE_EXTRACTORS = {
    "char_count": length,
    "word_count": text.word_count,
    "sentence_count": text.sentence_count,
    "capital_ratio": text.capital_ratio,
    "symbol_repetition": text.symbol_repetition,
    "digit_ratio": text.digit_ratio,
}
FEATURES = tuple(FEATURE_EXTRACTORS)

HISTOGRAM_BINS = 20
PAIR_BINS = 10
PERCENTILES = (25, 50, 75, 99)


def profile_raw_columns(raw: DataFrame) -> DataFrame:
    """Profile every raw column except ``msg_id``."""
    return profiles.column_profile(
        raw, [name for name in raw.columns if name != "msg_id"]
    )


def class_balance(messages: DataFrame) -> DataFrame:
    """Return the message count and percentage per class, ranked by count."""
    class_counts = messages.groupBy("label").agg(count("*").alias("messages"))
    ranked = top_n_rows(
        class_counts, [desc("messages"), "label"], len(intake.CLASS_NAMES), "size_rank"
    )
    # Use integer arithmetic for exact half-up rounding; a double could fall just below the midpoint.
    total_sql = "sum(messages) OVER ()"
    percentage = expr(
        f"((20000 * messages + {total_sql}) div (2 * {total_sql})) / 100 AS percentage"
    )
    label_name = intake.label_name(col("label")).alias("label_name")
    return ranked.select("label", label_name, "messages", percentage, "size_rank")


def extract_text_features(messages: DataFrame) -> DataFrame:
    """Extract the six features from each message's raw text."""
    features = [
        extractor(col("message")).alias(name)
        for name, extractor in FEATURE_EXTRACTORS.items()
    ]
    return messages.select("msg_id", "label", *features)


def feature_histograms(features: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return profiles.histograms(features, FEATURES, "label", bins, "messages")


def feature_pairs(features: DataFrame, bins: int = PAIR_BINS) -> DataFrame:
    return profiles.pair_density(features, FEATURES, "label", bins, "messages")


def feature_correlation(features: DataFrame) -> DataFrame:
    return profiles.correlation_matrix(features, ["label", *FEATURES])


def feature_quantiles(features: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each feature per class."""
    estimates = estimate_quantiles(
        features, FEATURES, [pct / 100 for pct in PERCENTILES], by=["label"]
    )
    return estimates.selectExpr(
        "label",
        "measure AS feature",
        "int(round(share * 100)) AS pct",
        "row_count AS messages",
        "estimate",
    )


def write_exploration_report(raw: DataFrame, output: str) -> DataFrame:
    """Write the report tables to ``output``, and return the summary statistics per feature and class."""
    features = save_table(
        extract_text_features(intake.validate_and_save_messages(raw, output)),
        f"{output}/features",
    )
    reports = {
        "column_profile": profile_raw_columns(raw),
        "class_balance": class_balance(features),
        "histograms": feature_histograms(features),
        "pair_density": feature_pairs(features),
        "correlation": feature_correlation(features),
        "summary": profiles.summarize_features(features, FEATURES, "label", "messages"),
    }
    return save_tables(reports, output)["summary"]
