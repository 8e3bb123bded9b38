"""Helpers for building small test corpora. All languages, words and people are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ri tol ven suk jär mä ski".split(),
    "south": "bo que ña del cio ra les ós".split(),
    "east": "ша ло вет ник ра ду мы ско".split(),
    "west": "th ing ough ea wh str ly ck".split(),
}
# Column names that the operators also use for their intermediate columns.
CLASHING_COLUMNS = "doc found hits key salt shard score spans items n_words language row digest".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 345 !?",
    "x",
    "\x00  😀 é\u0301",
    "long" * 50_000,
]


def generate_text(seed: int, words: int = 60, lang: str = "north") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new, unique words."""
    words, rng = text.split(), Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def collect_column(df: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    rows = df.select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]
