"""Query entry points that run the message jobs on a folder of input tables. Outputs go to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sluicebox.functions.text import digit_token_ratio
from sluicebox.operators import char_model, word_vectors
from sluicebox.operators.lemmas import with_lemmas
from sluicebox.operators.splits import with_split
from sluicebox.plans.messages import (
    classifiers,
    exploration,
    filtering,
    intake,
    rebalancing,
    terms,
    tokens,
    training,
)
from sluicebox.scratch import materialize, create_scratch_folder
from sluicebox.sources.catalog import read_table, stream_table
from sluicebox.streaming.runner import await_all


def sms_ingest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the label and text of every record in the raw CSV exports, regardless of file encoding."""
    return intake.ingest_files(
        read_table(spark, sf_dir, "sms_files"), create_scratch_folder(spark)
    )


def sms_dedupe_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid messages without exact duplicates, encoding ham as 0 and spam as 1."""
    return intake.validate_and_save_messages(
        _read_raw_messages(spark, sf_dir), create_scratch_folder(spark)
    )


def sms_stream_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all raw rows as a stream and return the deduplicated messages table."""
    job = intake.MessageMergeStream(spark, create_scratch_folder(spark))
    await_all(*job.start(stream_table(spark, sf_dir, "sms_messages")))
    return job.messages.read()


def sms_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each raw column: populated, missing and distinct counts, and the most frequent value."""
    return exploration.profile_raw_columns(_read_raw_messages(spark, sf_dir))


def sms_class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class distribution of ham and spam messages."""
    return exploration.class_balance(_load_distinct_messages(spark, sf_dir))


def sms_text_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract length, capitalisation, punctuation and digit features for each message."""
    return exploration.extract_text_features(_load_distinct_messages(spark, sf_dir))


def sms_feature_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each text feature per class."""
    return exploration.feature_histograms(materialize(sms_text_features(spark, sf_dir)))


def sms_feature_pair_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the joint distribution of each pair of text features per class, on a 10 by 10 grid."""
    return exploration.feature_pairs(materialize(sms_text_features(spark, sf_dir)))


def sms_feature_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations among the label and the six text features."""
    return exploration.feature_correlation(sms_text_features(spark, sf_dir))


def sms_feature_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of each text feature per class."""
    return exploration.feature_quantiles(sms_text_features(spark, sf_dir))


def sms_exploration_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all exploration report tables and return a comparison of text features between classes."""
    return exploration.write_exploration_report(
        _read_raw_messages(spark, sf_dir), create_scratch_folder(spark)
    )


def sms_clean_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each message into lowercase ASCII words and remove stop words."""
    return (
        _tokenizer(spark, sf_dir)
        .token_lists(_load_distinct_messages(spark, sf_dir))
        .drop("message")
    )


def sms_spell_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each distinct word to the most frequent dictionary word within an edit distance of two."""
    return tokens.build_spelling_corrections(
        tokens.split_into_words(_load_distinct_messages(spark, sf_dir)),
        _read_lexicon(spark, sf_dir),
    )


def sms_noun_lemmas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct token with its noun lemma."""
    token_counts_df = (
        _load_token_occurrences(spark, sf_dir)
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    return with_lemmas(token_counts_df, _read_lexicon(spark, sf_dir))


def sms_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's lowercased, spell-corrected and lemmatised tokens, and its numeric token ratio."""
    tokenized_df = tokens.normalize(
        _load_distinct_messages(spark, sf_dir), _read_lexicon(spark, sf_dir)
    )
    return tokenized_df.withColumn(
        "digit_token_ratio", digit_token_ratio(col("tokens"))
    )


def sms_normalize_cased(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's spell-corrected and lemmatised tokens, preserving case."""
    return tokens.normalize(
        _load_distinct_messages(spark, sf_dir),
        _read_lexicon(spark, sf_dir),
        keep_case=True,
    )


def sms_term_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each token's count and relative frequency per class."""
    return terms.compute_term_frequencies(_load_token_occurrences(spark, sf_dir))


def sms_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 30 most frequent normalised words per class."""
    return terms.get_top_terms(sms_normalize(spark, sf_dir))


def sms_top_terms_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 30 most frequent tokens per class using a frequent-items sketch."""
    return terms.estimate_top_terms(_load_token_occurrences(spark, sf_dir))


def sms_distinct_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct text and token counts per class before deduplication."""
    return terms.estimate_distinct_counts(
        intake.parse_labelled_messages(_read_raw_messages(spark, sf_dir)),
        _tokenizer(spark, sf_dir),
    )


def sms_stream_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all raw rows as a stream and return the token counts per class."""
    job = terms.TermCountStream(
        spark, create_scratch_folder(spark), _read_lexicon(spark, sf_dir)
    )
    await_all(job.start(stream_table(spark, sf_dir, "sms_messages")))
    return job.counts.read()


def sms_vocabulary_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each message's tokens all occur in spam, all occur in ham, and are all rare in ham."""
    return rebalancing.compute_vocabulary_flags(
        materialize(sms_clean_tokens(spark, sf_dir))
    )


def sms_downsample_ham(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tokenized messages after dropping the first 1,500 low-information ham messages."""
    return rebalancing.downsample_ham(
        materialize(sms_clean_tokens(spark, sf_dir)), "msg_id"
    ).kept


def sms_shuffle_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the messages and their tokens to CSV in random order and read them back."""
    tokenized_df = _tokenizer(spark, sf_dir).token_lists(
        _load_distinct_messages(spark, sf_dir)
    )
    exported_df = rebalancing.shuffle_and_export(
        tokenized_df, ["msg_id"], create_scratch_folder(spark)
    )
    return exported_df.fillna({"message": ""}).select(
        "msg_id", "row_position", "label", "message", "tokens"
    )


def sms_rebalance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebalance the tokenized messages by adding synthetic spam, shuffling and downsampling ham."""
    return rebalancing.rebalance(
        materialize(sms_normalize_cased(spark, sf_dir)), create_scratch_folder(spark)
    ).kept


def spam_char_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an indexed character vocabulary from the spam corpus."""
    return char_model.build_char_vocabulary(_load_spam_corpus(spark, sf_dir))


def spam_char_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode every eight-character context in the spam corpus and its next character."""
    corpus_df = materialize(_load_spam_corpus(spark, sf_dir))
    return char_model.one_hot_windows(
        char_model.char_windows(corpus_df), char_model.build_char_vocabulary(corpus_df)
    )


def spam_next_char_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the next-character distribution in spam for each context of up to eight characters."""
    window_counts_df = char_model.count_windows(_load_spam_corpus(spark, sf_dir))
    return char_model.with_probabilities(char_model.count_next_chars(window_counts_df))


def spam_synthesize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate 500 synthetic spam messages."""
    return rebalancing.synthesize_spam(sms_clean_tokens(spark, sf_dir))


def spam_synthesize_to_parity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate enough synthetic spam messages to make the class counts equal."""
    messages_df = materialize(_load_distinct_messages(spark, sf_dir))
    ham_count, spam_count = rebalancing.count_by_class(messages_df)
    return rebalancing.synthesize_spam(
        _tokenizer(spark, sf_dir).token_lists(messages_df), ham_count - spam_count
    )


def sms_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each message to a split: 64% train, 16% validation and 20% test."""
    return with_split(_load_distinct_messages(spark, sf_dir), "msg_id").drop("message")


def sms_word_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token's count and, for frequent tokens, a 100-dimensional embedding learned from context."""
    return word_vectors.train_word_vectors(sms_clean_tokens(spark, sf_dir))


def sms_skipgram_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train word vectors with MLlib's Word2Vec, using the same output schema as ``sms_word_vectors``."""
    return word_vectors.train_word_vectors(
        sms_clean_tokens(spark, sf_dir), skipgram=True
    )


def sms_padded_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode messages as sequences of pretrained word vectors, left-padded to the same length."""
    tokenized_df = materialize(sms_clean_tokens(spark, sf_dir))
    return word_vectors.build_padded_sequences(
        tokenized_df, read_table(spark, sf_dir, "word_vectors")
    )


def sms_mean_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each message as the mean of its pretrained word vectors."""
    return word_vectors.compute_mean_vectors(
        sms_clean_tokens(spark, sf_dir), read_table(spark, sf_dir, "word_vectors")
    )


def sms_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on imbalanced, lowercased messages and return each message's spam probability."""
    return training.train_plain(
        _read_raw_messages(spark, sf_dir),
        _read_lexicon(spark, sf_dir),
        create_scratch_folder(spark),
    )


def sms_classifier_rebalanced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on rebalanced, cased messages and return each message's spam probability."""
    return training.train_rebalanced(
        _read_raw_messages(spark, sf_dir),
        _read_lexicon(spark, sf_dir),
        create_scratch_folder(spark),
    )


def sms_sequence_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an order-sensitive classifier and return spam probabilities for original and reversed token order."""
    return training.train_sequence(
        _read_raw_messages(spark, sf_dir),
        _read_lexicon(spark, sf_dir),
        create_scratch_folder(spark),
    )


def sms_vector_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on word vectors learned from the messages and return each message's spam probability."""
    return training.classify_by_mean_vector(
        sms_normalize(spark, sf_dir).drop("digit_token_ratio")
    )


def sms_compare_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the plain and rebalanced classifiers on the same test set."""
    return training.compare_versions(
        _read_raw_messages(spark, sf_dir),
        _read_lexicon(spark, sf_dir),
        create_scratch_folder(spark),
    )


def sms_apply_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload the plain and rebalanced classifiers, then score the messages in the raw exports."""
    scratch_folder = create_scratch_folder(spark)
    training.compare_versions(
        _read_raw_messages(spark, sf_dir), _read_lexicon(spark, sf_dir), scratch_folder
    )
    records_df = intake.ingest_files(
        read_table(spark, sf_dir, "sms_files"), scratch_folder
    )
    return classifiers.classify_records(
        records_df, training.get_version_folders(scratch_folder), scratch_folder
    )


def sms_training_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return training and validation loss and accuracy after each of ten epochs."""
    return training.compute_training_history(sms_clean_tokens(spark, sf_dir))


def sms_score_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload a classifier, then batch-score all messages."""
    raw_df = _read_raw_messages(spark, sf_dir)
    scratch_folder = create_scratch_folder(spark)
    filtering.train_spam_filter(
        raw_df, _read_lexicon(spark, sf_dir), f"{scratch_folder}/filter"
    )
    return filtering.score_messages(
        raw_df, f"{scratch_folder}/filter", f"{scratch_folder}/scored"
    )


def sms_stream_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all messages through a saved classifier and route each to inbox or spam."""
    scratch_folder = create_scratch_folder(spark)
    filtering.train_spam_filter(
        _read_raw_messages(spark, sf_dir),
        _read_lexicon(spark, sf_dir),
        f"{scratch_folder}/filter",
    )
    spam_filter = filtering.SpamFilter(spark, f"{scratch_folder}/filter")
    router = filtering.MessageRouter(spark, scratch_folder, spam_filter)
    await_all(router.start(stream_table(spark, sf_dir, "sms_messages")))
    return spam_filter.with_training_split(router.routed()).select(
        "msg_id", "split_name", "probability", "route"
    )


def _read_raw_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "sms_messages")


def _read_lexicon(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "lexicon")


def _load_distinct_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return intake.deduplicate_messages(_read_raw_messages(spark, sf_dir))


def _tokenizer(spark: SparkSession, sf_dir: str) -> tokens.Tokenizer:
    return tokens.Tokenizer(_read_lexicon(spark, sf_dir))


def _load_token_occurrences(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _tokenizer(spark, sf_dir).token_uses(_load_distinct_messages(spark, sf_dir))


def _load_spam_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rebalancing.build_spam_corpus(sms_clean_tokens(spark, sf_dir))
