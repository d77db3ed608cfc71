"""Small made-up documents, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, value int"
WORDS = ["ma", "re", "to", "sil", "ver", "un", "da", "ko", "pi", "lun", "é", "ñu", "straße"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(WORDS, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, sources=None):
    """Rows of the documents table, with extra columns whose names operators use inside."""
    rows = [(i, t, "en", sources[i] if sources else "a", len(t or ""), "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 1) -> list:
    """Texts with nulls, emptiness, ties, copies, near copies and one very long word among plain ones."""
    rng = random.Random(seed)
    plain = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    near = [" ".join([*plain[3].split()[:-1], w]) for w in ("ko", "pi")]
    return [*plain, None, "", " \t\n", plain[0], plain[0], plain[5].upper(), *near, "a" * 3000, "x", "x y", "\x85 \xa0 z"]
