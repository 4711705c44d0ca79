"""Helpers for building small test corpora. All text, including low-quality and toxic samples, is synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

import duckdb
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "hash check size digest node group bucket seed key copies row score keep host path rule best id label quality "
    "component_id fingerprint content metadata spans dropped _chunk"
).split()
SYLLABLES = {
    "en": "th er an ing tion ed wh ly sh ou".split(),
    "de": "sch ein ung keit ü ß ch ver ge pf".split(),
    "fr": "eau é que oi ment ç le ai eux è".split(),
    "ru": "ст но ов ра ий ж щ ко ен ы".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f",
    "one",
    "One\ttwo  THREE",
    "one two three",
    "12 345 ?!",
    "É é \u0130 😀 \0 x",
    "a\u00a0b c\u2028d",
    "é" * 9 + "\n" + "é" * 10,
    "x" * 70_000,
    "same " * 300,
]


class TextGenerator(random.Random):
    def words(self, num_words: int, lang: str = "en") -> list[str]:
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.randint(1, 4)))
            for _ in range(num_words)
        ]

    def line(self, num_words: int, lang: str = "en") -> str:
        return " ".join(self.words(num_words, lang)).capitalize() + "."

    def text(self, num_lines: int = 4, lang: str = "en") -> str:
        return "\n".join(self.line(self.randint(8, 30), lang) for _ in range(num_lines))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = f"new{self.randrange(10**9)}"
        return " ".join(words)


def make_documents(texts, start_id: int = 0) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, start_id)
    ]


def with_edge_case_rows(docs: list[dict]) -> list[dict]:
    """Append the edge-case texts at both ends of the bigint ID range, a duplicate row and a row with a null ID."""
    edge_case_docs = make_documents(EDGE_CASE_TEXTS, -(2**63)) + make_documents(
        EDGE_CASE_TEXTS, 2**63 - len(EDGE_CASE_TEXTS)
    )
    return [*docs, *edge_case_docs, docs[1], docs[2] | {"doc_id": None}]


def get_docs_with_ids(docs: list[dict]) -> list[dict]:
    return [
        row | {"text": row["text"] or ""} for row in docs if row["doc_id"] is not None
    ]


def table(spark, rows: list[dict], name: str = "documents"):
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    extra_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if f" {column} " not in f" {SCHEMAS[name]}"
    ]
    schema = ", ".join(
        [SCHEMAS[name], *(f"`{column}` string" for column in extra_columns)]
    )
    return make_df(
        spark, [dict.fromkeys(extra_columns, "clash") | row for row in rows], schema
    ).repartition(3)


def write_tables(folder, **rows: list[dict]) -> str:
    """Write all tables to ``folder`` as Parquet; those not given in ``rows`` are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, query: str) -> list[dict]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    cursor = connection.execute(query)
    return [
        dict(zip([column[0] for column in cursor.description], row))
        for row in cursor.fetchall()
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingles_of(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def find_connected_components(sets: dict, threshold_pct: int = 80) -> dict:
    """Map each key to the smallest key in its connected component, linking sets by all-pairs Jaccard similarity."""
    neighbors = defaultdict(set)
    for left, right in combinations(sets, 2):
        intersection_size = len(sets[left] & sets[right])
        if intersection_size and 100 * intersection_size >= threshold_pct * len(
            sets[left] | sets[right]
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)
    component_ids = {}
    for key in sorted(sets):
        queue = [key]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = key
                queue.extend(neighbors[node])
    return component_ids
