"""Small synthetic corpora and reference implementations of logic shared by corpus operators."""

import random
import re

from pyspark.sql.types import StructType

from gaugeflow.sources.tables import create_literal_table

# Word-splitting edge cases. U+00A0, U+0085 and U+001F look like whitespace but are not delimiters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded\tand\r\nbroken  ",
    "no break\x85next\x1fline \x00 nul",
    "ÉCOLE école Ecole 漢字 🙂🙂",
    "x" * 5000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=100_000):
    """Generate reproducible random text with `num_words` words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_replacements):
    """Replace `num_replacements` randomly chosen words with new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def table(spark, schema, rows):
    struct_type = StructType.fromDDL(schema)
    return create_literal_table(
        spark, struct_type, [dict(zip(struct_type.names, row)) for row in rows]
    )


def make_documents_df(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def smallest_reachable(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}
