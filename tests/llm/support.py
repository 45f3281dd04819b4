"""Synthetic data generators and shared helpers for the LLM tests."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMNS = """id pos rank group score count label parent shard part lines removed key place listed_id _salt payload
    words row rate copies cell vector kept component_id name size topic n_tokens""".split()


def generate_words(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]
    words = {}
    while len(words) < count:
        words["".join(rng.choices(syllables, k=rng.randint(2, 4)))] = None
    return list(words)


def generate_text(rng: random.Random, words: list[str], length: int) -> str:
    return " ".join(rng.choices(words, k=length))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def find_component_ids(ids, edges) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
