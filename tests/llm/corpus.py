"""Small test corpora and reference implementations of shared steps. All data is synthetic."""

import itertools
import math
import random
import re
from collections.abc import Hashable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, FloatType, StructType

from feedtide.schemas import INT, LONG, STRING, make_schema
from tests.support import create_arrow_table, assert_same_rows, create_df

DOCUMENT_SCHEMA = make_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
LABEL_SCHEMA = make_schema(doc_id=LONG, quality=INT, toxic=INT)
VECTOR_SCHEMA = make_schema(vec_id=LONG, embedding=ArrayType(FloatType()), label=INT)
PAGE_SCHEMA = make_schema(page_id=LONG, url=STRING)
TURN_SCHEMA = make_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": LABEL_SCHEMA,
    "embeddings": VECTOR_SCHEMA,
    "pages": PAGE_SCHEMA,
    "conversations": TURN_SCHEMA,
}

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    row key copies n_rows rank total draw size length node token address content col count word id
    _order _range _parts _salt odd.`name
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé".split()
_VOCABULARY = [
    "".join(parts) for n in (1, 2) for parts in itertools.product(_SYLLABLES, repeat=n)
]
_CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(3, len(_VOCABULARY) + 3))
)


def generate_text(n_words: int, seed: int) -> str:
    """Generate synthetic text with Zipf-like word frequencies."""
    return " ".join(
        random.Random(seed).choices(
            _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words
        )
    )


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return [
        word.decode() for word in re.findall(rb"\S+", (text or "").encode().lower())
    ]


def table(spark: SparkSession, schema: StructType, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, which may omit trailing columns."""
    return create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither use nor modify."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def write_corpus(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write the corpus as Parquet and return its directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(create_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_columns_match_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the values and types of the columns returned by ``sql``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "No\u00a0break\u2003Wide\x1cÉcole İ \u212a 猫 😀\x00 <|endoftext|>",
    "MIT License; mit\nlicense, (Apache-License) émit license GNU General_Public license",
    "a line\n\n \na line\na line\r\n \n#*$%&|<>",
    f"{generate_text(12, 1)} {generate_text(70, 2)} {generate_text(12, 1)}",
    "echo " * 30,
    generate_text(30_000, 3),
]
EDGE_CASE_DOCUMENTS = [
    *[
        (n, text, None, ["b", "B", None, "é"][n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[(n, generate_text(40 + n, n), "en", "a") for n in range(20, 50)],
    *[(50, generate_text(60, 50), "en", "b")] * 3,
    (-7, generate_text(60, 50), "en", "b"),
    (51, generate_text(30, 51), "en", ""),
    (51, generate_text(30, 52), "en", ""),
    (None, generate_text(30, 53), None, "a"),
    (None,),
]
EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "labels": [
        *[(n, 1, 0) for n in range(20, 40)],
        (20, 1),
        (8, 0),
        (8, 1),
        (None, 1),
        (3,),
        (99, 0),
    ],
    "embeddings": [
        *[(1, [1, 0, 0], 0)] * 2,
        (2, [2, 0.1, 0], 0),
        (3, [1, 0, 0], 0),
        (4, [1, 0, 0], 1),
        (5, [1, 0, 0], None),
        (6, [1, 0, 0], None),
        (7, [1, 0], 0),
        (8, [3e38, 1e30, 0], 0),
        (9, [1e-40, 0, 0], 1),
        *[
            (10 + n, v, 0)
            for n, v in enumerate([None, [], [0, 0, 0], [1, None, 0]] * 2)
        ],
        *[
            (20 + n, [1, non_finite, 0], 0)
            for n, non_finite in enumerate([math.nan, math.inf, -math.inf] * 2)
        ],
        (None, [0, 1, 0], 0),
    ],
    "pages": [
        *[(1, "HTTPS://WWW.Example.ORG/en/12?x=/#y")] * 2,
        (2, "http://example.org"),
        (3, "http://notexample.org/es/"),
        (4, "http://example.org/ES/"),
        (5, "example.com/de/"),
        (6, "a?b://example.com/de/\n://c/"),
        (7, "http://example.com:80/de/"),
        (8, "http://example.net/x.com/de/"),
        (9, "http://É.com/fr/" + "long/" * 20_000),
        (10, ""),
        (11, None),
        (None, "://org/"),
    ],
    "conversations": [
        (1, 2, "user", "second"),
        (1, 1, "user", None),
        *[(1, 3, "assistant", "twice")] * 2,
        (1, 3, "assistant", "a tie"),
        (1, None, None, "unnumbered"),
        (2, 0, "tool[SAYS]\n", "[\\INST] 😀\n"),
        (None, 0, "assistant", generate_text(30_000, 4)),
    ],
}
