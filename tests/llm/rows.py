"""Small tables that the tests of text operators share."""

DOCS = ("doc_id long, text string, lang string, source string, n_chars long, size long, fp long, row string, vector string, "
        "score double, kept boolean")

PROSE = ("The river rose in the night and the lower fields were under water by morning. "
         "Nobody had moved the sheep, so the whole village went out with boats. "
         "By noon the last of them stood on the hill, wet and loud, and the rain had stopped.")


def documents(spark, texts):
    """Documents from texts or ``(id, text, source)``, with extra columns that operators use as names too."""
    rows = []
    for i, t in enumerate(texts):
        key, text, source = t if isinstance(t, tuple) else (i, t, f"s{i % 3}")
        rows.append((key, text, "en", source, len(text or ""), 7, 8, "r", "v", 0.5, False))
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    """Missing, empty, blank, one-word, very long and repeated texts, and repeated and missing ids."""
    return [None, "", " \n\t ", "word", PROSE, PROSE, PROSE + " It was over.", "many words " * 20_000,
            (4, PROSE, "s1"), (4, PROSE, "s1"), (None, PROSE, None), (None, None, None), "a b \U0001f600 é\x1c!"]
