"""Helpers for building small test corpora. All texts, personal data and URLs are synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Sequence
from html import escape
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.frames import create_small_df

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row number key size score rank shard place fingerprint identity held_out verdict host "
    "length ids epochs features lang_pred tagged_spans count _salt _range record a.b "
    "leaf address prefix position site page counts width"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two words",
    "TWO\tWORDS\n",
    "12345 !!! ...",
    "É é\u00a0É\u2028x \x1cy\x00z \U0001f3ac 日本語のテキスト",
    "J\u030c j\u030c e\u0301. \u0301a İstanbul ΟΔΟΣ. It's,'s A.B., x<|endoftext|>Y <|ENDOFTEXT|>",
    "é\U0001f3ac a.b@mail.example.com_c@d.e@f.g 10.0.0.1.5 256.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, +44 20 7946 0000",
    "one line " * 30_000,
    "x" * 20_000 + " " + "7" * 6000,
]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "etaoinshr"
) -> str:
    """Generate sentences of random words drawn from ``alphabet``."""

    def random_word() -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(2, 7)))

    return " ".join(
        random_word() + rng.choice([*[""] * 9, ",", ".", ".\n"])
        for _ in range(num_words)
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, edge-case texts, ties and duplicate rows and IDs."""
    rng = random.Random(5)
    alphabets = {"aa": "etaoinshr", "bb": "kuzwäjy"}
    sources = [
        "big",
        "big",
        "big",
        "small",
        "Zed",
        "é",
        "\U0001f3ac",
        "\uffee",
        "",
        None,
    ]
    docs = []
    labels = [(None, 1, 0), (3, None, None), (7000, 0, 1), (4, 7, 0)]
    for doc_id in range(80):
        lang = rng.choice(list(alphabets))
        is_high_quality = doc_id % 5 != 0
        text = generate_text(rng, rng.randint(20, 90), alphabets[lang])
        text = text if is_high_quality else text.replace(" ", "$$ ")
        docs.append((doc_id, text, lang, rng.choice(sources), len(text)))
        labels.append((doc_id, int(is_high_quality), 0))
    docs += [
        (100 + n, text, None, sources[n % 10], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs += [docs[1]] * 40 + [(-(2**62), *docs[2][1:]), (None, *docs[3][1:])]
    docs += [
        (4, generate_text(rng, 30), "aa", "small", 1),
        (None, generate_text(rng, 30), "aa", "", 1),
    ]
    docs += [(500, "", "aa", "wordless", 0), (None, None, None, None, None)]

    vectors = list(enumerate(np.random.default_rng(2).normal(size=(210, 6)).tolist()))
    vectors += [(300 + n, vectors[0][1]) for n in range(60)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0] * 5 + [None],
        [np.nan] * 6,
        [1.0] * 5 + [np.inf],
    ]
    vectors += [(100 * (4 + n), vector) for n, vector in enumerate(invalid_vectors)]
    vectors += [(-100, [1.0, 2.0]), (2001, [2.0, -1.0])]

    urls = [
        *(
            None,
            "",
            "example.org/es/1",
            "://",
            "http://example.org",
            "http://example.org?x=/es/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/1#x",
            "http://example.org/ES/",
            "http://example.org/en/12",
        ),
        *(
            "http://badexample.org/es/",
            "http://example.org:80/es/",
            "http://É.com/de/?u=a://b/",
        ),
        *(
            "http://com/fr/",
            "x://a.com/de",
            "http://a.net/" + "/".join(map(str, range(3000))),
        ),
        *["http://a.net/b/c/d/e/f/g/h/i/j/k/l/m/n/o/p/q/r/s/t/u/v/w/x/y/z/5"] * 30,
    ]
    htmls = [
        text and f"<nav>Home</nav><article><p>{escape(text)}"
        for text in EDGE_CASE_TEXTS
    ]
    pages = [(n, url, htmls[n % len(htmls)]) for n, url in enumerate(urls)]
    return {
        "documents": docs,
        "labels": labels + labels[:9],
        "embeddings": vectors,
        "pages": [*pages, (None, *pages[6][1:]), pages[6]],
    }


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the tables as Parquet with ``CONFLICTING_COLUMNS`` added; omitted tables are empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for extra_column in CONFLICTING_COLUMNS:
            table = table.append_column(
                extra_column, pa.array([extra_column] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def make_text_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def is_held_out(doc_id: int | None, num_folds: int, fold: int) -> bool:
    """Return whether the document ID hashes to the held-out fold."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
