"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "x",
    "  two  spaces,\ttab\n\nand a trailing space ",
    "Ünïcödé 日本語のテキスト 😀𝔘 ﬁ no\u00a0break em\u2003 space\u0085 é",
    "<s> </s> <unk> <|endoftext|> <0x41>",
    "nul\x00byte and line\r\nends;\r",
    "it's 1234567 o'clock'll" + " " * 40 + "!",
    "a" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "place",
    "spans",
    "component_id",
    "n_shingles",
    "root",
    "node",
    "bucket",
    "shard",
    "ids",
    "start",
]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text from synthetic words of two or three syllables."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]

    def build_word(word_id: int) -> str:
        return "".join(
            syllables[word_id // 70**position % 70]
            for position in range(2 + (word_id >= 70**2))
        )

    return " ".join(build_word(rng.randrange(vocabulary)) for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, 12)
    return " ".join(words)


def compute_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
