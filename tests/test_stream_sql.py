import pytest

from mailsift.plans import streams, streams_sql
from tests.compare import assert_matches_sql

CASES = [
    (streams.stream_ingest_feed, streams_sql.STREAM_INGEST_FEED, ["line_id", "pos"]),
    (streams.stream_featurize_feed, streams_sql.STREAM_FEATURIZE_FEED, ["line_id", "pos"]),
    (streams.stream_score_feed, streams_sql.STREAM_SCORE_FEED, ["line_id", "pos", "model_id"]),
    (streams.stream_evaluate_saved_models, streams_sql.STREAM_EVALUATE_SAVED_MODELS,
     ["model_id"]),
    (streams.stream_train_perceptron, streams_sql.STREAM_TRAIN_PERCEPTRON, ["n_rows"]),
    (streams.stream_train_sgd, streams_sql.STREAM_TRAIN_SGD, ["n_rows"]),
    (streams.stream_train_passive_aggressive, streams_sql.STREAM_TRAIN_PASSIVE_AGGRESSIVE,
     ["n_rows"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, sf_mid, job, sql, key):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql, key)
