"""Every stage over a small folder."""

import corpus_pipeline as P


def test_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    seen = [docs.count()]
    columns = docs.columns
    for name, stage in P.STAGES:
        docs = P.stored(stage(spark, docs, sf_small), "stage")
        seen.append(docs.count())
        assert seen[-1] > 0, name
        assert docs.columns == columns or name == P.STAGES[-1][0]
    assert seen[0] > seen[1] > seen[2] >= seen[3]
    assert seen[1] > 0.7 * seen[0]
    assert {"sequence_id", "offset", "length"} <= set(docs.columns)


def test_null_and_repeated_ids_lose_no_text(spark):
    made_up = [(None, "a lone text without an id"), (None, "some other words stand here"), (4, "rivers run down to the sea"), (4, "bread is baked every morning"), (7, "one text twice"), (5, "one text twice"), (None, "one text twice")]
    docs = spark.createDataFrame(made_up, "doc_id long, text string")
    kept = P.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*made_up[:4], made_up[5]], key=str)
