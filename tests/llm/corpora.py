"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import get_data_dir
from tests.samples import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    text_hash document score size line node root other part bucket table fingerprint component_id
    n_rows tokens words start length window shard position offset place_0 features quality draw
""".split()
VOCABULARY = [
    a + b + c for a in "bdfgkmprstv" for b in "aeiou" for c in ("l", "nd", "rk", "sh")
]


def random_text(seed: int, n_words: int = 60) -> str:
    """Generate deterministic text from lowercase nonsense words."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "İß ΟΔΟΣ no break 😀 中文 é \x1c\x00"),
    (905, random_text(905, 40_000)),
    (906, "x" * 50_000),
    (907, random_text(907)),
    (907, random_text(907)),
    (908, random_text(908)),
    (908, random_text(909)),
    (None, random_text(910)),
    (None, None),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a corpus with ``doc_id``, ``text``, ``extra_ddl`` columns and conflicting columns."""
    documents_df = table(
        spark, f"doc_id bigint, text string{extra_ddl}", *rows
    ).coalesce(2)
    return documents_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("in the way"))
    )


def load_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns from a table in the sf0.01 dataset."""
    arrow_table = pq.read_table(
        f"{get_data_dir('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching ``tests.samples.values``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def groups_of(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, computed by merging sets."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
