"""Small test corpora. All text, including the credentials, is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.plans.small import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "doc doc_key spans size start words x kept shard key _lookup_doc_key".split()
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()


def prose(chance: random.Random, n_words: int) -> str:
    """Generate random words of one to four syllables, grouped into sentences and lines."""
    words = [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(n_words)
    ]
    for i in range(0, n_words, 12):
        words[i] = words[i].capitalize()
        words[i - 1] += "."
    return "".join(
        word + ("\n" if i % 36 == 35 else " ") for i, word in enumerate(words)
    ).rstrip()


def apply_random_edits(chance: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    words = text.split()
    for _ in range(n_edits):
        i = chance.randrange(len(words))
        words[i : i + 1] = chance.choice(
            [[f"new{chance.randrange(30)}"], [], [words[i]] * 2]
        )
    return " ".join(words)


def edge_case_texts() -> list[tuple]:
    """Return (doc_id, text) rows that cover edge cases.

    Includes nulls, exact and near duplicates, shared passages, unusual whitespace and one long text.
    """
    rng = random.Random(5)
    originals = [prose(rng, rng.choice([30, 80, 150, 400])) for _ in range(40)]
    passage = prose(rng, 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "one two three",
        "One two  three",
        "É é",
    ]
    texts += ["a\xa0b\x00c d", "a " * 700, "a b c " * 90, "🌿 " * 25 + "x" * 3000]
    texts += [*originals, *originals[:4], originals[0].upper()]
    texts += [
        apply_random_edits(rng, text, rng.randint(1, 6))
        for text in originals[:10]
        for _ in range(3)
    ]
    texts += [f"{prose(rng, 25)} {passage}\n{prose(rng, n)}" for n in (0, 1, 300)]
    texts += [f"{prose(rng, 30_000)}\n{passage}\n{passage}\n \n \n{originals[20]}"]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 1000), len(texts) - 2)]
    rows = list(zip(rng.sample(ids, len(ids)), texts))
    return [*rows, rows[0], rows[15], rows[15]]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) rows and add the conflicting columns."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    docs = create_small_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(3)
