"""Edge-case texts and corpus table builders. All test data here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.llm.corpus import SCHEMAS

# Column names that the operators use internally or add to their output.
COLLIDING_COLUMNS = """
    row text_hash node component component_id kept size lot weight target threshold epochs copies spans kind start end
    ids n_tokens vector fingerprint score rank page place calls part json budget features guess col raw hex assign
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "It's John's; they'RE here, I'd say: we'll see!?",
    "two  spaces   three\n\nlines\n\n\n and \ta tab\r\n",
    "no\u00a0break \u00a0 em\u2003 \u2028 next\u0085line \u3000 \x1c\x1f \u180e\u200b\ufeff end ",
    "数字 123 ４５６ ½ Ⅷ 😀👍🏽 e\u0301 İß ẞ नमस्ते مرحبا \U0001e4d0's",
    "a\n\n<|endoftext|> b<|endoftext|>",
    "\x00 null\x00byte ...,,,!!! a.b,c",
    "a" * 3001,
    "=" * 255 + " " * 300 + "x" * 257,
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words using only letters that are not hex digits."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "ghiklmnopu")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digit_to_letter)
        for _ in range(n_words)
    )


def table(name: str, partial_rows: Iterable[tuple], clashing: bool = False) -> pa.Table:
    """Build a corpus table from tuples of leading column values, filling the remaining columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in partial_rows], schema
    )
    for column in COLLIDING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            column, pa.array([column] * len(arrow_table), pa.string())
        )
    return arrow_table


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
