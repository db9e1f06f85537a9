"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Documents with the same fingerprint are first collapsed into one vertex, so a group of duplicates
costs no more than one document. Vantage-point trees find the edges between vertices, and the
connected components form the groups. Only fingerprints and ids are shuffled for these steps.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from healthspark.errors import InvalidArgumentError
from healthspark.llm.joins import document_key, salted_join, staged, unique_column_name
from healthspark.llm.vantage_tree import find_near_pairs
from healthspark.operators.components import label_connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_STEP = 50_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. A null text, or one without words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise InvalidArgumentError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``key`` and ``is_first`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts without words are matched
    like any others. Rows with null or duplicate ids are matched on their own texts; a group with
    only null ids has a null ``component_id``. Texts are never truncated, an empty input returns an
    empty result, and other columns are ignored.
    """
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = staged(docs.select(document_key().alias("key"), fingerprint_col))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    vertices_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges_df = find_near_pairs(vertices_df, max_distance, spanning=True)
    components_df = staged(
        label_connected_components(vertices_df, "fingerprint", edges_df)
    )
    canonical_df = components_df.groupBy("component").agg(
        F.min("first")["key"].alias("first")
    )
    lookup_df = salted_join(
        components_df.drop("first"), canonical_df, "component", spread_by="fingerprint"
    )
    return salted_join(
        fingerprints_df, lookup_df, "fingerprint", spread_by="key"
    ).select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "key",
        (F.col("key") == F.col("first")).alias("is_first"),
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group: the one with the smallest id.

    That row is returned only once, even if it is duplicated in the input.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy_no")
    canonical_keys_df = staged(
        groups_df.filter("is_first").select(F.col("key").alias(key_col)).distinct()
    )
    tiebreaker = F.xxhash64(F.struct("*").dropFields("text").cast("string"))
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(canonical_keys_df, key_col, "semi")
        .drop(key_col, row_number_col)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, n, None) for n in range(shingle_size)))
    )
    digests = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(digests, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(words) - shingle_size + 1)
    return int.from_bytes(majority_bits.tobytes(), "big", signed=True)
