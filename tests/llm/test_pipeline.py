"""The stages one after another on made-up documents."""

import random

import corpus_pipeline


def test_stages_drop_junk_and_copies_and_hide_addresses(spark, tmp_path):
    rng = random.Random(9)
    words = ["river", "stone", "under", "light", "carries", "the", "old", "of", "a", "bridge", "mill", "boat", "north", "quiet"]

    def prose():
        return " ".join(rng.choice(words) for _ in range(60)) + "."

    texts = [prose() if i % 3 else prose().upper().replace(" ", "!! ") for i in range(240)]
    copied = f"{prose()} Write to someone@example.org today."
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate(texts)] + [(500, copied, "s0"), (501, copied, "s0")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 240, 2)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert {i for i in range(240) if i % 3} | {500, 501} == set(kept[0])
    assert set(kept[1]) == set(kept[0]) - {501}
    assert "someone@example.org" in kept[1][500] and "someone@example.org" not in kept[2][500]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} <= set(kept[1])
