"""Small made-up documents with the odd rows that every operator must take."""

import random

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row string, fp long, part int"


def prose(rng: random.Random, n: int) -> str:
    """Made-up text of ``n`` words, a line break every dozen words."""
    words = [rng.choice("ka lo mi nu re so ti va".split()) + rng.choice("b d f g k l".split()) * rng.randint(1, 2) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def row(doc_id, text, source="a"):
    """A document with extra columns whose names operators might use themselves."""
    return doc_id, text, source, "en", len(text or ""), "x", 1, 2


def odd_rows():
    return [
        row(9001, None), row(9002, ""), row(9003, " \n\t "), row(9004, "one", None), row(None, "no id"),
        row(9005, "same row"), row(9005, "same row"), row(9005, "same id, other text"), row(9006, "long " * 20_000),
    ]


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
