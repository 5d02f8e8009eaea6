"""The whole corpus pipeline on a small table of made-up documents."""

import random

import corpus_pipeline

# All texts and the credential are made up for the test.
SECRET = "9f1c04b7aa1e5d3388c0f2d4e6b8a79013c5d7e9"


def test_documents_become_packed_sequences(spark, scratch):
    draw = random.Random(1)
    words = "the of and to in river stone lamp winter garden quiet market seven letter open bread table".split()
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(30)]
    rows = [(i, text, "en", f"src{i % 3}", len(text)) for i, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "src1", len(texts[0])), (101, texts[1] + " the end", "en", "src1", 0)]
    rows += [(102, "### $$$ ***", "en", "src1", 11), (103, None, None, None, None), (104, "", "en", "src1", 0)]
    rows += [(105, f'{" ".join(draw.choices(words, k=80))} api_token = "{SECRET}" the end', "en", "src2", 0)]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(30), 105}
    assert SECRET not in kept[105] and all(kept[i] == text for i, text in enumerate(texts))

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} <= set(kept) and packed
    sequences = {}
    for row in sorted(packed, key=lambda r: r.offset):
        assert len(row.ids) == 4 * row.length and sequences.get(row.sequence_id, 0) == row.offset
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 2048
