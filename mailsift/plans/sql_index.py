"""SQL statements (DuckDB dialect) by job name, for checking the Spark jobs against DuckDB."""

from __future__ import annotations

from mailsift.plans import (
    corpus_sql, evaluation_sql, feed_sql, naive_bayes_sql, streams_sql, tfidf_sql, training_sql,
)


def statements() -> dict[str, str]:
    return {
        "validate_mails": corpus_sql.VALIDATE_MAILS,
        "label_index_fixed": corpus_sql.LABEL_INDEX_FIXED,
        "label_index_by_frequency": corpus_sql.LABEL_INDEX_BY_FREQUENCY,
        "tokenize_mails": corpus_sql.TOKENIZE_MAILS,
        "remove_stop_words": corpus_sql.REMOVE_STOP_WORDS,
        "word_vocabulary": corpus_sql.WORD_VOCABULARY,
        "embed_mails": corpus_sql.EMBED_MAILS,
        "text_length": corpus_sql.TEXT_LENGTH,
        "featurize_mails": corpus_sql.FEATURIZE_MAILS,
        "batch_label_codes": corpus_sql.BATCH_LABEL_CODES,
        "decode_feed": feed_sql.DECODE_FEED,
        "quarantine_feed": feed_sql.QUARANTINE_FEED,
        "feed_batch_summary": feed_sql.FEED_BATCH_SUMMARY,
        "confusion_matrix": evaluation_sql.CONFUSION_MATRIX,
        "classification_metrics": evaluation_sql.CLASSIFICATION_METRICS,
        "confusion_report": evaluation_sql.CONFUSION_REPORT,
        "compare_models": evaluation_sql.COMPARE_MODELS,
        "metrics_by_day": evaluation_sql.METRICS_BY_DAY,
        "train_perceptron": training_sql.TRAIN_PERCEPTRON,
        "train_sgd": training_sql.TRAIN_SGD,
        "train_passive_aggressive": training_sql.TRAIN_PASSIVE_AGGRESSIVE,
        "resume_training": training_sql.RESUME_TRAINING,
        "train_linear_sharded": training_sql.TRAIN_LINEAR_SHARDED,
        "classify_mails": training_sql.CLASSIFY_MAILS,
        "compare_learners": training_sql.COMPARE_LEARNERS,
        "compare_shard_counts": training_sql.COMPARE_SHARD_COUNTS,
        "latest_model_snapshot": training_sql.LATEST_MODEL_SNAPSHOT,
        "predict_linear": training_sql.PREDICT_LINEAR,
        "evaluate_saved_models": training_sql.EVALUATE_SAVED_MODELS,
        "snapshot_training_accuracy": training_sql.SNAPSHOT_TRAINING_ACCURACY,
        "term_vocabulary": tfidf_sql.TERM_VOCABULARY,
        "term_counts": tfidf_sql.TERM_COUNTS,
        "inverse_document_frequency": tfidf_sql.INVERSE_DOCUMENT_FREQUENCY,
        "tfidf": tfidf_sql.TFIDF,
        "assemble_tfidf_features": tfidf_sql.ASSEMBLE_TFIDF_FEATURES,
        "train_perceptron_tfidf": tfidf_sql.TRAIN_PERCEPTRON_TFIDF,
        "compare_encodings": tfidf_sql.COMPARE_ENCODINGS,
        "classify_naive_bayes": naive_bayes_sql.CLASSIFY_NAIVE_BAYES,
        "classify_unlabelled_mails": naive_bayes_sql.CLASSIFY_UNLABELLED_MAILS,
        "explain_decisions": naive_bayes_sql.EXPLAIN_DECISIONS,
        "choose_spam_threshold": evaluation_sql.CHOOSE_SPAM_THRESHOLD,
        "run_live_filter": streams_sql.RUN_LIVE_FILTER,
        "stream_ingest_feed": streams_sql.STREAM_INGEST_FEED,
        "stream_featurize_feed": streams_sql.STREAM_FEATURIZE_FEED,
        "stream_score_feed": streams_sql.STREAM_SCORE_FEED,
        "stream_evaluate_saved_models": streams_sql.STREAM_EVALUATE_SAVED_MODELS,
        "stream_train_perceptron": streams_sql.STREAM_TRAIN_PERCEPTRON,
        "stream_train_sgd": streams_sql.STREAM_TRAIN_SGD,
        "stream_train_passive_aggressive": streams_sql.STREAM_TRAIN_PASSIVE_AGGRESSIVE,
    }
