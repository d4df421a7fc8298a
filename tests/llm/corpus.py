"""Test data generators and table helpers. All prose and personal data here is synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMN_TYPES = {
    "documents": dict(
        doc_id="int64", text="utf8", lang="utf8", source="utf8", n_chars="int64"
    ),
    "pages": dict(page_id="int64", url="utf8", html="utf8"),
    "benchmark": dict(item_id="int64", text="utf8"),
}
_SYLLABLES = "ba ce di fo gu ha ji ko lu me né ño pa ri so tü".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ten-word sentences of synthetic words. Different seeds share no long word sequence."""
    rng = Random(seed)
    words = ("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new random words."""
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices("qwxyz", k=12))
    return " ".join(words)


def benchmark_items() -> list[tuple]:
    """Return long, short, overlapping, duplicate and wordless items whose IDs sort differently as strings."""
    return [
        (2, generate_text(900, 30)),
        (10, generate_text(900, 12)),
        (10, generate_text(900, 12)),
        (11, "Zyx, wvu!"),
        (12, " ?! "),
        (13, None),
        (None, generate_text(901, 10)),
    ]


def edge_case_texts() -> list[str | None]:
    """Return texts that cover the edge cases of every operator."""
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 25_000)
    return [
        *(
            None,
            None,
            "",
            "",
            " \t\n\r\v\f",
            "one",
            "ONE",
            "one two",
            "é",
            "É",
            "\x00 \x85\xa0 x",
        ),
        *(
            base,
            base,
            base.upper(),
            replace_random_words(base, 1, 1),
            replace_random_words(base, 2, 3),
            replace_random_words(base, 3, 30),
        ),
        *(
            f"{generate_text(10 + i, 80)}\n{passage} {generate_text(20 + i, 40)}"
            for i in range(3)
        ),
        *(
            long_text,
            replace_random_words(long_text, 4, 20),
            "a" * 3000,
            "a" * 70 + "b",
            "ab " * 900,
            "x" * 49,
            "x" * 49,
        ),
        f"{generate_text(5, 60)}\nsame line.\n\n\nsame line.\n \n \nsame line.\r\nHome | News | About\n",
        " ".join(f"{word}###" for word in generate_text(6, 80).split()),
        f"{generate_text(7, 60)} {generate_text(900, 14).upper().replace(' ', ' -- ')} zyx WVU {generate_text(901, 10)}",
        f"{generate_text(8, 60)} {generate_text(900, 25)}",
        f"{generate_text(9, 70)} 🙂 kim.1@mail.example.org, 10.0.0.255 or "
        "+1 (202) 555-0147; 4111 1111 1111 1111",
        "It's 1,000.5 <|endoftext|> we'll<|endoftext|>\n\n  <|startoftext|>ΟΔΟΣ é, 語\xa0 x \ny ",
    ]


def edge_case_documents() -> list[tuple]:
    """Return the edge-case texts with random IDs, plus a duplicate row, a duplicate ID and null IDs."""
    texts = edge_case_texts()
    ids = Random(0).sample([-5, 2**40, *range(100)], len(texts))
    rows = list(zip(ids, texts))
    rows += [
        rows[12],
        (ids[17], generate_text(30, 60)),
        (None, texts[11]),
        (None, generate_text(31, 60)),
    ]
    sources = ("web", "web", "books", None)
    return [
        (
            doc_id,
            text,
            None if i % 5 == 0 else "xx",
            sources[i % 4],
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(rows)
    ]


def _to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(COLUMN_TYPES[table_name].items())
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all corpus tables, empty unless rows are given, and return the folder."""
    for table_name in COLUMN_TYPES:
        pq.write_table(
            _to_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as tuples, without Spark."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def read_document_texts(folder: str) -> list[tuple[int | None, str]]:
    """Read each document's ID and text, replacing null text with an empty string."""
    return [
        (doc_id, text or "")
        for doc_id, text in read_rows(folder, "documents", "doc_id", "text")
    ]


def documents(
    spark: SparkSession, texts: list[str | None], sources=("web",)
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and sources assigned round-robin."""
    rows = [
        (i, text, "xx", sources[i % len(sources)], len(text or ""))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(_to_arrow_table("documents", rows))


def with_clashes(rows: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' output and intermediate columns."""
    column_names = """
        block clean_text component digest hit_spans ids item_ids kept licence masked_text n_bytes
        N_Tokens n_words others over_limit pii_spans queue range_no spans start text_no _origin a.b
        count head lang_pred lang_spans rank score term
    """
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in column_names.split())
    )
