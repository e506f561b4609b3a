"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256
from itertools import batched

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from tallyfield.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "words lines n_words stratum level quality score predicted held_out word count row fingerprint mask digest "
    "content bucket keep_id kept block others document id piece length ids sequence_id offset chunk start host path"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = "ka to mi ra sel un be dor fi la né ost".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).rstrip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "one"),
    (
        6,
        "É two\N{NO-BREAK SPACE}words\x1c \x00 🙂 ΟΔΟΣ it's 12345 <|endoftext|>\r\n\r\n",
    ),
    (
        7,
        "é two\N{NO-BREAK SPACE}words\x1c \x00 🙂 ΟΔΟΣ it's 12345 <|endoftext|>\r\n\r\n",
    ),
    (8, generate_text(8, 60)),
    (8, generate_text(8, 60)),
    (9, generate_text(9, 30_000)),
    (10, "ab" * 3_000),
    (11, "again " * 500),
    (
        12,
        f"  {generate_text(12, 25)}\n{generate_text(8, 60)}\n# | #\n\n# | #\n{generate_text(13, 25)} ",
    ),
    (-13, generate_text(14, 40)),
    (None, generate_text(14, 40)),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows, with null attributes and extra conflicting columns."""
    df = create_local_df(spark, rows, "doc_id BIGINT, text STRING")
    return with_conflicting_columns(
        df.selectExpr("*", "string(NULL) AS lang", "bigint(NULL) AS n_chars")
    )


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of a DataFrame as a multiset, ignoring order and preserving duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def windows(text: str | None, size: int) -> list[tuple]:
    tokens = words(text)
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def reference_statistics(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    n_chars = sum(map(len, tokens))
    ratios = {
        "n_words": (len(tokens), 1),
        "mean_word_length": (n_chars, len(tokens)),
        "symbols_per_word": (sum(map(text.count, "#*$%&|<>")), len(tokens)),
        "exclamations_per_word": (sum(map(text.count, "!?")), len(tokens)),
        "stops_per_word": (sum(map(text.count, ".,;:")), len(tokens)),
        "capital_share": (
            sum(unicodedata.category(char) == "Lu" for char in text),
            n_chars,
        ),
        "digit_share": (sum(map(text.count, "0123456789")), n_chars),
        "distinct_word_share": (len(set(tokens)), len(tokens)),
        "dup_line_share": (len(lines) - len(set(lines)), len(lines)),
        "words_per_line": (len(tokens), len(lines)),
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }


def reference_fingerprint(text: str | None) -> int:
    lowered = ascii_lower(text)
    shingles = windows(lowered, min(3, len(words(lowered)))) if words(lowered) else []
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_components(
    fingerprints: Iterable[int], max_distance: int = 3
) -> dict[int, frozenset]:
    """Map each fingerprint to its connected component, using brute-force pairwise Hamming distances."""
    components = []
    for fingerprint in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any(
                (fingerprint ^ other).bit_count() <= max_distance for other in component
            )
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset([fingerprint]).union(*adjacent)]
    return {
        fingerprint: component for component in components for fingerprint in component
    }


def reference_substring_dedup(rows: list[tuple], window_size: int = 13) -> list[tuple]:
    """Return each row's id, word count and words outside any n-gram shared with a smaller id. Null ids sort last."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, text)
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, _, text in ranked:
        for window in windows(text, window_size):
            min_ranks[window] = min(min_ranks.get(window, rank), rank)
    results = []
    for rank, doc_id, text in ranked:
        duplicate_starts = [
            start
            for start, window in enumerate(windows(text, window_size))
            if min_ranks[window] < rank
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        results.append(
            (
                doc_id,
                len(words(text)),
                [
                    word
                    for i, word in enumerate(words(text))
                    if i not in removed_positions
                ],
            )
        )
    return results


def hex_digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return hex_digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, fanout) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [hex_digest(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Return the id, leaf, subroot, root and proof of each (id, source, ...) row, building the trees level by level."""
    subtrees = []
    for source in sorted(
        {row[1] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    ):
        entries = sorted(
            (row[0] is not None, row[0], plain_leaf(row))
            for row in rows
            if row[1] == source
        )
        subtrees.append(
            (entries, *reference_merkle_tree([leaf for _, _, leaf in entries], fanout))
        )
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, tuple(leaf_proof + subroot_proof))
        for (entries, subroot, leaf_proofs), subroot_proof in zip(
            subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(entries, leaf_proofs)
    ]


def reference_root_from_proof(node: str, proof: Iterable[tuple]) -> str:
    for left_siblings, right_siblings in proof:
        node = hex_digest(left_siblings, node, right_siblings)
    return node
