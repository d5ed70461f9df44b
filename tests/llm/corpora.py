"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from atalaya.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "It's  THEY'LL\n\n don't ,. 12345 x",
    "Éa ÿ ß İstanbul J̌ é ́a ΟΔΟΣ ÀB. Þ, a×b",
    "日本語のテキスト 😀😀 a   b  c 　 \x85d \x1c\x1fe \x00 f ",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "a" * 3000 + " " * 300 + "!" * 700,
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = """row id root group listed survives digest length prefix_hash content copies size unit origin rate extra
    target coded rating toxic kept _word _bit _mask _part""".split() + [
    "a.b"
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(
        "".join("ta ne ri lo mu sa ke di po fu".split()[int(d)] for d in str(n))
        for n in word_ids
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def documents(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to test for name collisions."""
    return (
        create_small_df(spark, rows, schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("extra")))
    )


def load_sample_texts(folder: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def reference_shingles(text: str | None, n: int = 5) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict:
    neighbours, roots = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def near_duplicate_roots(rows) -> dict[int, int]:
    shingle_sets = [
        (doc_id, reference_shingles(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    return reference_connected_components([doc_id for doc_id, _ in shingle_sets], edges)
