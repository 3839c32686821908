"""Near-duplicate documents by SimHash.

A fingerprint's bits are majority votes of the hashes of a text's word shingles. Documents link
when their fingerprints differ in at most two bits; groups are what links connect.

Candidates come from the pigeonring principle. Cut a fingerprint into three segments that form
a ring: if two fingerprints differ in at most two bits, some segment is equal, and the chain of
segments that starts there stays within its proportional budget (no difference in one segment,
at most one in two, at most two in all three). One difference in the second segment leaves one
half of it equal, so such a pair shares one of six keys: a segment with half of the next.
Fingerprints that share no key with another drop out before any bits are compared.

The rest are compared without pairing up a group: two fingerprints are within two bits exactly
when some value is within one bit of both. Each remaining fingerprint is sent to its 65 such
values, and those that meet link to their smallest. At most 65 can meet, however large a group
of near copies is, and exact copies are one fingerprint from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.stored import stored

#: Bit positions where the three segments begin, and their widths.
SEGMENTS = ((0, 21), (21, 21), (42, 22))

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    import numpy as np
    import xxhash

    words = text.translate(_LOWER).split()  # splits at ASCII white space only, for bytes
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    # bit k of each byte, summed for 255 hashes at a time in the bytes of one number
    ones = np.zeros((8, 8), np.int64)
    blocks = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    blocks.ravel()[: len(hashes)] = hashes
    for k in range(8):
        sums = ((blocks >> np.uint64(k)) & np.uint64(0x0101010101010101)).sum(axis=1, dtype=np.uint64)
        ones[:, k] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = ones.ravel() * 2 > len(hashes)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit number; 0 for NULL and texts without words."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [fingerprint(t.encode(), shingle) if t else 0 for t in texts]
            yield pd.Series([f - (1 << 64) if f >> 63 else f for f in found], dtype="int64")

    return fingerprints(text)


def _bits(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def chain_keys(value: Column) -> Column:
    """Six keys: each segment with either half of the next one in the ring."""
    keys = []
    for i, (start, width) in enumerate(SEGMENTS):
        next_start, next_width = SEGMENTS[(i + 1) % len(SEGMENTS)]
        half = next_width // 2
        for h, (begin, size) in enumerate(((next_start, half), (next_start + half, next_width - half))):
            chain = F.shiftleft(_bits(value, start, width), 11).bitwiseOR(_bits(value, begin, size))
            keys.append(chain + F.lit((2 * i + h) << 40))
    return F.array(*keys)


def close_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a`` > ``b`` that connect all distinct ``fingerprint`` values within two bits."""
    keys = fingerprints.select("fingerprint", F.explode(chain_keys(F.col("fingerprint"))).alias("key"))
    shared = keys.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high").select("key")
    candidates = stored(keys.join(shared, "key", "left_semi").select("fingerprint").distinct(), "candidates")
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)])
    near = candidates.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near")
    )
    met = near.groupBy("near").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return (
        met.select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key that links reach, the document's own included. A NULL
    text counts as one without words: fingerprint 0, linked like any other. Rows with a NULL key
    link like others but name a group only if it has no other key. Repeated rows stay.
    """
    hashed = stored(documents.select(F.col(key).alias("key"), simhash(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct")
    groups = connected_components(stored(close_links(distinct), "links"))
    labelled = distinct.join(groups.toDF("fingerprint", "group"), "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    names = labelled.groupBy("group").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members"))
    # groups of one fingerprint need no join by group: their name is its own smallest key
    several = stored(labelled.join(names.where("members > 1"), "group").select("fingerprint", "component_id"), "groups")
    named = distinct.join(several, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return hashed.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def hexadecimal(value: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicate_groups(documents).withColumn("fingerprint", hexadecimal(F.col("fingerprint")))
