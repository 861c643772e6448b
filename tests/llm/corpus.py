"""Small test corpora. All texts, including any abusive content, are synthetic."""

import random

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to".split(),
    "bb": "bür dej föx gwy häz qüv".split(),
}

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMN_NAMES = "id check _id _check _match _value _row _scored _range site line bucket count word votes toxic a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 345 !!! ###",
    "ÀÉÎ İstanbul ΟΔΟΣ ß 中文 😀 e\u0301 \u00a0nbsp\u2028line \x1c\x85 \x00nul",
    "same line\nsame line\r\n\nsame line\n",
    "go " * 700,
    "x" * 3000,
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic synthetic text with 12 words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def make_doc_rows(texts, **overrides) -> list[dict]:
    shared_fields = {"lang": "aa", "source": "site"} | overrides
    return [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")} | shared_fields
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows with edge-case texts, a very long text, a duplicate row, an ID with two texts, and nulls in every column."""
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 40_000),
            *(generate_text(seed, 90) for seed in range(2, 8)),
        ]
    )
    null_row = dict.fromkeys(SCHEMA.names)
    return [
        *rows,
        rows[-1],
        rows[-2] | {"text": generate_text(8, 90)},
        null_row,
        null_row | {"text": generate_text(9, 90)},
    ]


def create_docs_df(spark, rows: list[dict], partitions: int = 3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        partitions
    )


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_rows(df)}
