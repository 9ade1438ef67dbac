"""Small test corpora and helpers. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ba", "ke", "mi", "no", "ru", "sa", "te", "vo", "li", "dé", "gan", "por")

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key ids block position lot queue part start length offset slot fingerprint component_id kept score x group "
    "words phrases file labels document copy verdict n_words rule action size node vector cells event formatted"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "one two three",
    "It's 42, isn't it?  They'RE   here.\n\nÉTÉ été İstanbul K ΟΔΟΣ é. x×.",
    "a  b \n c\x85 d\x1f e \x00 f\\",
    "日本語のテキスト 🙂🙂 <|endoftext|> <|startoftext|>end., ,.",
    "a b c a b c a b c\nline\nline\n \n \nline\r\n",
]


def prose(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word.capitalize() if i % 10 == 0 else word)
        parts.append(".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " ")
    return "".join(parts).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows with nulls, a long text, a duplicate row and a duplicate ID."""
    rows = [
        (doc_id, text, "en", f"source-{doc_id % 2}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(100, prose(1, 30_000), "en", "source-0"), (101, prose(2, 80), None, None)]
    rows += [(102, prose(3, 70), "en", "source-1")] * 2
    return [
        *rows,
        (102, prose(4, 90), "en", "source-1"),
        (None, prose(5, 60), "en", "source-1"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) rows and add the conflicting columns."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(
            padded_rows, "doc_id long, text string, lang string, source string"
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to two partitions and add any CONFLICTING_COLUMNS that are not already present."""
    return df.coalesce(2).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
