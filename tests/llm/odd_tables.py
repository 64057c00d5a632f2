"""Small tables with everything that may go wrong in one place, written for the tests."""

import random

LANGS = ["en", "de", None, "", "é"]


def odd_documents(spark, folder, copies=3, seed=1):
    """Documents with NULL and empty texts, copies, a very long text, NULLs in every column but the id."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "naïve", "東京", "#tag", "x", "1234", "don't", "|"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = [None, "", " \t\n", "one", "a b c " * 40, text(30_000), "same line\nsame line\n\nother line", *(text(rng.randint(1, 200)) for _ in range(60))]
    texts += texts[-10:] * copies
    rows = [(3 * i + 1, t, rng.choice(LANGS), rng.choice(["web", "books", None]), None if t is None else len(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return docs.collect()


def odd_conversations(spark, folder, seed=2):
    """Invented chat turns: shared beginnings, repeated and unnumbered turns, missing roles and texts."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(45), 60, 61, 85]:
        for turn in range(rng.randint(1, 40 if conv == 7 else 5)):
            text = rng.choice(["hello", "hello there", "how are you", None, ""]) if turn < 3 else f"answer {rng.randint(0, 2)}"
            rows.append((conv, rng.choice([turn] * 9 + [None]), rng.choice(["user", "user", None, "assistant"]), text))
    rows += rows[:15]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    turns.repartition(3).write.parquet(f"{folder}/conversations.parquet")
    return turns.collect()
