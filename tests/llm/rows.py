"""Small document tables made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# White space of every kind, other scripts, repeated lines and windows, one long text.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b c d e f g h i j", "\x0bx\x0c y\r\nz \t",
    "é ü 漢字 😀 words around wide letters and so on here",
    "same line here\nsame line here\n \nsame line here\nlast",
    "a b c d e " * 12, "x " * 300, "# * $ % & | < > " * 3 + "one two three four",
    " no break\u0085spaces are letters of words here to us " * 2,
    " ".join(f"w{i % 977}" for i in range(20000)),
]


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["s"])[i % len(sources or ["s"])], len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Odd texts with null ids and hosts and a repeated row."""
    rows = [(i, t, None, None if i % 3 else "s", None) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id " * 20, "en", "s", 1), rows[7], rows[7]]
    return spark.createDataFrame(rows, SCHEMA)
