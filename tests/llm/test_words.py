"""Token counts of the source mix and the size of text batches."""

from restock.llm.mixing import mix_sources
from restock.llm.words import BATCH_BYTES, BATCH_SETTING, keep_batches_small


def test_mix_counts_the_words_of_odd_texts(spark):
    texts = [None, "", " \t\n", "one", " one\x0btwo\r\n", "a  b c d ", "long " * 50_000]
    docs = spark.createDataFrame([(i, text, "en", "site1") for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    mix = mix_sources(docs, budget_share=3.0)
    found = {row["doc_id"]: row["_tokens"] for row in mix.collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 1, 4: 2, 5: 3, 6: 50_000}


def test_text_batches_are_small_unless_the_session_says_otherwise(spark):
    before = spark.conf.get(BATCH_SETTING, None)
    try:
        spark.conf.unset(BATCH_SETTING)
        keep_batches_small(spark)
        assert spark.conf.get(BATCH_SETTING) == BATCH_BYTES
        spark.conf.set(BATCH_SETTING, "9m")
        keep_batches_small(spark)
        assert spark.conf.get(BATCH_SETTING) == "9m"
    finally:
        spark.conf.unset(BATCH_SETTING)
        if before is not None:
            spark.conf.set(BATCH_SETTING, before)
