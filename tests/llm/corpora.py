"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "block",
    "key",
    "label",
    "size",
    "score",
    "id",
    "kept",
    "n_removed",
    "home",
    "shard",
]

SYLLABLES = "ka lo mi ren tu sha vo ni pe dar"

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "Solo"),
    (9005, "solo"),
    (9006, "ñandú 漢字 🙂 \x00 " * 30),
    (9007, "a row that is there twice"),
    (9007, "a row that is there twice"),
    (9008, "an id with two texts"),
    (9008, "the greater of its texts"),
    (9008, None),
    (None, "a row without an id"),
    (-(2**63), "the least id"),
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = SYLLABLES
) -> str:
    """Generate random words of one to four syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word replacements."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_rows_with_duplicates(seed: int) -> list[tuple]:
    """Generate exact duplicates, near duplicates, periodic texts and edge case rows.

    About a third of the rows share a common passage.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 40)
    line = generate_text(rng, 11)
    original = generate_text(rng, 120)
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, 5)}"
        for _ in range(50)
    ]
    texts += [
        f"{generate_text(rng, 20)}\n{line}\n{generate_text(rng, 20)}" for _ in range(30)
    ]
    texts += [edited(rng, original, rng.randrange(6)) for _ in range(40)]
    texts += [generate_text(rng, rng.randrange(200)) for _ in range(20)]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "é" * 400,
        "ab " * 300,
        passage * 3,
        original.upper(),
    ]
    long_text = generate_text(rng, 30_000)
    texts += [long_text, edited(rng, long_text, 50)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, optional ``lang`` and conflicting columns."""
    docs = table(spark, "doc_id bigint, text string, lang string", records)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def max_text_per_id(records: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, sorted by id."""
    texts = {}
    for doc_id, text in records:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))
