import os

import pytest
from pyspark.sql import functions as F

from mailsift.plans import corpus, corpus_sql
from mailsift.sources import tables
from tests.compare import assert_matches_sql

CASES = [
    (corpus.validate_mails, corpus_sql.VALIDATE_MAILS, ["mail_id"]),
    (corpus.label_index_fixed, corpus_sql.LABEL_INDEX_FIXED, ["mail_id"]),
    (corpus.label_index_by_frequency, corpus_sql.LABEL_INDEX_BY_FREQUENCY, ["class"]),
    (corpus.tokenize_mails, corpus_sql.TOKENIZE_MAILS, ["mail_id"]),
    (corpus.remove_stop_words, corpus_sql.REMOVE_STOP_WORDS, ["mail_id"]),
    (corpus.word_vocabulary, corpus_sql.WORD_VOCABULARY, ["word"]),
    (corpus.embed_mails, corpus_sql.EMBED_MAILS, ["mail_id"]),
    (corpus.text_length, corpus_sql.TEXT_LENGTH, ["mail_id"]),
    (corpus.featurize_mails, corpus_sql.FEATURIZE_MAILS, ["mail_id"]),
    (corpus.batch_label_codes, corpus_sql.BATCH_LABEL_CODES, ["batch_date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corpus_job_matches_sql(spark, data_root, job, sql, key, scale):
    tables_dir = os.path.join(data_root, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, key)


def test_jobs_see_rows_added_to_a_table(spark, sf_small, tmp_path):
    """The table is a folder partitioned by split, to which a file is added between two runs."""
    mails = spark.read.parquet(f"{sf_small}/mails.parquet")
    path = f"{tmp_path}/mails.parquet"
    early = mails.where("mail_id % 2 = 0")
    early.write.partitionBy("split").parquet(path)
    before = [job(spark, str(tmp_path)).count() for job in (corpus.text_length, corpus.tokenize_mails)]
    mails.exceptAll(early).write.mode("append").partitionBy("split").parquet(path)
    after = [job(spark, str(tmp_path)).count() for job in (corpus.text_length, corpus.tokenize_mails)]
    assert before[0] == before[1] < after[0] == after[1]
    assert after[0] == corpus.text_length(spark, sf_small).count()


def test_a_file_of_one_row_group_is_spread_over_the_cores(spark, tmp_path):
    """One task reads a whole row group, however many partitions its file is cut into."""
    rows = spark.range(4000).select(F.col("id").alias("mail_id"), F.sha2(F.col("id").cast("string"), 256).alias("body"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/mails.parquet")
    settings = {"spark.sql.files.maxPartitionBytes": "8k", "spark.sql.files.openCostInBytes": "1k"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        mails = tables.mails(spark, str(tmp_path))
        sizes = [r["count"] for r in mails.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000
    assert max(sizes) < 1000
