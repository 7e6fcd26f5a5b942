"""The stages on a few documents made for the test: each drops what it should and keeps the rest."""

import corpus_pipeline


def test_stages(spark, tmp_path):
    def text(name, count=60):
        return " ".join(f"{name}{i}" for i in range(count))

    shared = text("shared", 12)
    rows = [(1, text("a")), (2, text("b") + "\n" + shared), (3, text("c") + "\n" + shared), (4, text("a")),
            (5, "too short"), (6, text("bench", 20) + " " + text("d")), (7, None),
            (8, " ".join(f"a{i}" if i % 30 else f"new{i}" for i in range(60)))]
    docs = spark.createDataFrame([(i, t, "en", f"host{i}", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text("bench", 20))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 6, 8], [1, 2, 3, 6, 8], [1, 2, 3, 6], [1, 2, 3]]
    assert docs.where("doc_id = 3").first().text == text("c")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == {1, 2, 3}


def test_a_copy_loses_its_short_lines_too(spark):
    text = "Contents\none two three four five six seven eight nine\nshort end"
    docs = spark.createDataFrame([(1, text, 0), (2, text, 0), (3, "Contents\nown words", 0)],
                                 "doc_id long, text string, n_chars long")
    assert sorted(map(tuple, corpus_pipeline.line_dedup(spark, docs, "").collect())) == [
        (1, text, len(text)), (3, "own words", 9)]
