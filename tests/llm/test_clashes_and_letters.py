"""Document columns that share a name with working columns, and what counts as a letter or a prior."""

from __future__ import annotations

from attendance.llm import exact_dedup, language_id


def test_documents_keep_columns_of_any_name(spark):
    rows = [(1, "Same", "a", 1), (2, "same", "b", 2), (3, "other", "c", 3), (3, "other", "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, copy int")
    for names in (("digest", "copy"), ("_digest", "_copy")):
        kept = exact_dedup.keep_one_of_each_text(docs.toDF("doc_id", "text", *names))
        assert kept.columns == ["doc_id", "text", *names]
        assert sorted(map(tuple, kept.collect())) == [(2, "same", "b", 2), (3, "other", "c", 3)]


def test_numerals_are_no_letters_and_the_prior_is_that_of_all_texts(spark):
    # Made-up texts that both languages share, so that only the prior tells them apart.
    docs = spark.createDataFrame([(n, "la la", "xx" if n % 10 else "yy") for n in range(2000)], "doc_id long, text string, lang string")
    model = language_id.train(docs, per_language=50)
    assert model.predict("½ ² Ⅷ 12") == ("und", 0.0)
    language, score = model.predict("la")
    assert language == "xx" and 0.85 < score < 0.95
