"""Small tables for the tests of the text jobs."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Texts made up for the tests: empty, blank, mixed scripts, special strings, control characters.
ODD_TEXTS = [None, "", " ", "\n\n  \n", "don't we'll 'tis 's's ''re", "a<|endoftext|> b", "<|endoftext|>", "x" * 5000,
             "naïve café – 12½ ½ 　  x", "tab\tand\r\nline  ends \n", "日本語 テキスト 🙂🙂", "é \x00 \x1c \x85 end",
             "word " * 3000, "1234567890 3.14", "...!!! ???", "Same text.", "Same text."]


def documents(spark, texts, first_id: int = 0):
    """A documents table; extra columns carry names that the jobs use themselves."""
    rows = [(first_id + i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_documents(spark):
    """Odd texts, a repeated row, a null id, and columns with clashing names."""
    rows = documents(spark, ODD_TEXTS)
    more = spark.createDataFrame([(3, "repeated row", None, None, None)] * 2 + [(None, "no id", None, None, None)], DOCUMENTS)
    return rows.unionByName(more).selectExpr("*", "1 as n_tokens", "'x' as word", "2 as row", "3 as length", "4 as score")
