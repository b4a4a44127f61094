"""Synthetic test corpora. All texts, addresses and conversations in this directory are fictional."""

import re
from random import Random

from pyspark.sql.functions import lit

from farelake.sources.tables import literal_table
from tests.helpers import rows

_SYLLABLES = (
    "an ba de el fi go hu in jo ka le mi no or pa qui ru sa te ul ve wo".split()
)


def documents(spark, records):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return literal_table(
        spark, list(records), "doc_id bigint, text string"
    ).repartition(3)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words):
    """Generate sentences of synthetic words. Different seeds produce different sentences."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def with_extra_columns(df, *names):
    """Add literal columns whose values are their own names, including one name that needs quoting."""
    return df.select("*", *(lit(name).alias(name) for name in (*names, "a.b c")))


def assert_extra_columns_preserved(df, *names):
    assert set(rows(df, *names, "`a.b c`")) == {(*names, "a.b c")}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
