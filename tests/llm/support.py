"""Synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"

# Synthetic texts covering null, whitespace, Unicode, special-token and length edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces   and a tail ",
    "line\nbreaks \n here\r\n and\r there;\r\n",
    "no\xa0break \xa0 em\u2003 \u2003 space\u3000 \x85 \x1c x",
    "ÉCOLE École école İstanbul ß",
    "marks ▁ a▁ b▁▁c ▁",
    "<s> </s><unk> <|endoftext|> x<|endoftext|>y  <|endoftext|>",
    "it's they 're we'll ' s 12 345.6",
    "nul\x00byte \x01 \x7f \ufffd",
    "日本語のテキスト、空白なし。" * 30,
    "🙂 👩‍👩‍👧 e\u0301 𝔘",
    "a" + " " * 200 + "b",
    "ab" * 3000,
]


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only A-Z."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba de ki lo mu na ri so"
) -> str:
    """Generate random sentences from ``syllables``, favoring short words."""
    syllable_list, words = syllables.split(), []
    for _ in range(num_words):
        word = "".join(rng.choices(syllable_list, k=rng.choice([1, 1, 2, 2, 3, 4])))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice(["."] + [""] * 9)
        )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to ``text``."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"x{rng.randrange(50)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its component ID (the smallest reachable ID) and its degree."""
    adjacency = {node: set() for node in ids}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return {
        node: (component_ids[node], len(neighbors))
        for node, neighbors in adjacency.items()
    }


def load_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Load one column of a sample table as a dict keyed by the table's first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
