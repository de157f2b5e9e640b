"""Texts made up for the tests: nulls, blanks, odd characters, repeats and a very long one."""

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A b  c\tD\r\ne", "don't we'll I'D", "<|endoftext|> x<|endoftext|>y <|ENDOFTEXT|>",
    "É ÉTÉ naïve Straße ΣΟΦΟΣ İstanbul", "éa ́b", "x y z\u0085w", "12 345 3.14 1,000", "...!!! ?(a)'b' \"q\"",
    "漢字かな \U0001f600\U0001f600", "same text twice", "same text twice", "trailing  ", "a\x1cb\x00c", "word " * 30_000, "x" * 5000,
    "½ 2²", "Ⅷ ١٢",
]


def odd_documents(spark):
    """The odd texts as a table with extra columns, some named like columns that operators make."""
    rows = [(i, t, None, 7, "s") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_tokens int, part string")
