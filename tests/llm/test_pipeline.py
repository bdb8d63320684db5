"""The corpus pipeline on made-up documents whose fate is known."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_what_it_should(spark, scratch_dir):
    draw = random.Random(8)
    words = {"en": ["the", "and", "with", "house", "water", "there", "which"], "de": ["der", "und", "mit", "haus", "wasser", "dort", "welche"]}
    vocabulary = {x: [*known, *("".join(draw.choices("abcdefg" if x == "en" else "mnopqrs", k=5)) for _ in range(300))] for x, known in words.items()}
    texts = [" ".join(draw.choices(vocabulary["de" if i % 2 else "en"], k=200)) for i in range(80)]
    item = " ".join(draw.choices(vocabulary["en"], k=12))
    odd = [None, "", "12 34 !", texts[0], texts[1] + "\n", texts[2][:500] + " " + item + " " + texts[2][500:]]
    rows = [(i, t, None if i % 7 == 0 else "de" if i % 2 else "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate([*texts, *odd])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("b", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == [*[f.split()[0] for f in SCHEMA.split(", ")], *["epoch"] * (number == 4)]
    everything = set(range(len(rows)))
    assert everything - kept[0] == {80, 81, 82}
    assert kept[0] - kept[1] == {0}
    assert len(kept[1] - kept[2]) == 1 and kept[1] - kept[2] < {1, 84}
    assert kept[2] - kept[3] == {85}
    assert kept[4] <= kept[3]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").collect()} == kept[4]
