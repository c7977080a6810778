"""Synthetic text and edge-case rows for the corpus operator tests."""

import random
import re
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne pi ro su ta ve wi xo yu zé".split()
_SHORT_WORDS = "the of and to a in is it".split()
_LONG_WORDS = list(map("".join, product(_SYLLABLES, repeat=3)))
WORDS = _SHORT_WORDS + random.Random(0).sample(_LONG_WORDS, 6000)
_CUMULATIVE_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(WORDS) + 2)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "İstanbul ΟΔΟΣ Straße ǅ é  nbsp em 😀 漢字 \x00 \x1c\x85 it's 1½²",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> </w>",
    "x" * 3000,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Sample ``count`` words from a Zipf distribution."""
    return rng.choices(WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=count)


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate a text of ``count`` words, split into sentences and lines."""
    parts = []
    while count:
        length = min(count, rng.randint(4, 18))
        parts += [" ".join(words(rng, length)).capitalize() + ".", rng.choice("  \n")]
        count -= length
    return "".join(parts[:-1])


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(WORDS)
    return " ".join(tokens)


def generate_labelled_texts(count: int) -> tuple[list[str], list[int]]:
    """Generate texts and quality labels, with about a third of the texts corrupted and labelled 0."""
    rng = random.Random(5)
    corruptions = (
        lambda tokens: " | ".join(tokens),
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(
            rng.choice([word, word, "casino", "jackpot"]) for word in tokens
        ),
    )
    texts = [generate_prose(rng, rng.randint(60, 200)) for _ in range(count)]
    labels = [int(rng.random() < 2 / 3) for _ in texts]
    return [
        text if is_clean else rng.choice(corruptions)(text.split())
        for text, is_clean in zip(texts, labels)
    ], labels


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame(spark, list(enumerate(texts)))


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return docs.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*names, "odd.name"))
    )
