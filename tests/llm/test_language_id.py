from spendcast.llm.language_id import document_languages, fit_profiles, identify_language, text_vectors


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id")
    out = document_languages(spark, sf_dir).toPandas().set_index("doc_id").join(docs)
    unseen = out[out.held_out]
    assert len(unseen) > 150
    assert (unseen.lang_pred == unseen.lang).mean() > 0.97
    assert out.score.between(0, 1).all()


def test_texts_without_letters_are_undetermined(spark):
    rows = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None)]
    profiles = fit_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert profiles.languages == ("en", "fr")
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",), ("the dog",), ("LE CHIEN",)], "text string")
    found = [(r.lang_pred, r.score > 0) for r in identify_language(odd, profiles).collect()]
    assert found == [("und", False)] * 3 + [("en", True), ("fr", True)]


def test_no_labelled_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    profiles = fit_profiles(empty)
    assert profiles.languages == ()
    df = spark.createDataFrame([("some words",)], "text string")
    assert identify_language(df, profiles).first().lang_pred == "und"


def test_long_texts_are_summed_over_all_their_pieces(monkeypatch):
    from spendcast.llm import language_id

    text = "some words of a text, then others. " * 40
    whole = text_vectors([text, "ab"])
    monkeypatch.setattr(language_id, "SLICE_CHARS", 100)
    monkeypatch.setattr(language_id, "SLICE_TRIGRAMS", 7)
    pieces = text_vectors([text, "ab"])
    assert abs(whole - pieces).max() <= 2 * len(text) // 100 + 2
