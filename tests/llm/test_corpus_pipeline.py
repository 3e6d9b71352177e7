import corpus_pipeline


def test_stages_in_order(spark):
    """Invented documents: one holds a benchmark item, two are near copies, three share a line."""
    prose = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    shared = "this line stands in three documents"
    item = prose("item", 20)
    rows = [
        (1, f"{shared}\n{prose('a', 40)}", "en", "s", 1), (2, f"{shared}\n{prose('b', 40)}", None, "s", None),
        (3, f"{prose('c', 40)}\n{shared}", "en", None, 3), (4, prose("c", 39) + " x", "en", "s", 4),
        (5, f"{prose('d', 9)} {item} {prose('e', 9)}", "en", "s", 5), (6, None, None, None, None), (6, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert {r.doc_id: r.n_chars for r in docs.collect()}[1] == len(prose("a", 40))
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in docs.collect()) == [1, 2, 3, 5, 6]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = corpus_pipeline.decontamination.drop_contaminated(docs, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 6]
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_runs_on_tables(spark, sf_small):
    out = corpus_pipeline.run(spark, sf_small).collect()
    assert out and all(r.round_trip for r in out)
