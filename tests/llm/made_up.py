"""Synthetic test documents. All languages, addresses and credentials are fictitious."""

import os
import random
from collections.abc import Sequence
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SYLLABLES = {
    "aa": "ka to mi ne su ra po ki ta no".split(),
    "bb": "schw ung ä ich ber keit ö zt ver lich".split(),
    "cc": "жа ро ви ны шко да лю бе сто ча".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor at bucket content end fingerprint hash ids item_id label member node passage
    row shard size spans start value variant words""".split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ".\n"]) for word in words
    ).rstrip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, a very long text, duplicate texts and rows, and extreme IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, "Ünï 語 🙂\x00 <|endoftext|> it's  12,5 %"),
        (6, generate_text(6, 60_000)),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (8, generate_text(7, 80)),
        (None, generate_text(9, 50)),
        (-(2**63), generate_text(10, 40)),
        (2**63 - 1, generate_text(10, 40)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, lang])`` rows, plus columns to test name collisions."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(num_partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def read_sample_rows(
    data_dir: str, table_name: str = "documents", columns: int = 2
) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(column.to_pylist() for column in table.columns[:columns])))


@cache
def tokenizer(file: str) -> Tokenizer | SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    return (
        SentencePieceProcessor(path)
        if file == SENTENCEPIECE_MODEL
        else Tokenizer.from_file(path)
    )


@cache
def token_ids(file: str, text: str | None) -> list[int]:
    if file == SENTENCEPIECE_MODEL:
        return tokenizer(file).encode(text or "")
    return tokenizer(file).encode(text or "", add_special_tokens=False).ids


def components(nodes: Sequence, has_edge) -> list[set[int]]:
    """Return each node's connected component as a set of indices, computed by brute force."""
    groups = [{i} for i in range(len(nodes))]
    for a, first in enumerate(nodes):
        for b, second in enumerate(nodes[:a]):
            if groups[a] is not groups[b] and has_edge(first, second):
                merged = groups[a] | groups[b]
                for i in merged:
                    groups[i] = merged
    return groups


def smallest_id(rows: Sequence[tuple], group: set[int]) -> int | None:
    return min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
