"""Near duplicates by SimHash fingerprints, found through Golay codewords.

Two 64-bit fingerprints link when at most MAX_BITS bits differ. To find all such pairs without
comparing everything, the bits are cut into five segments. Of two linked fingerprints at least
one segment is equal, and the other 51 bits hold at most four errors, so one of their two
23-bit halves holds at most two. Every 23-bit word is within three bits of exactly one Golay
codeword, and words within two bits of each other share a codeword that is within four bits of
both. A fingerprint is therefore filed under (segment, its value, half, codeword) for every
codeword within four bits of either half, and linked fingerprints always meet in some file.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import cut, free_name, table, text_or_empty
from fieldvalue.llm.graph import components
from fieldvalue.session import ship_library

SHINGLE_WORDS, HASH_SEED = 4, 42
#: The segment scheme holds for this many differing bits and fewer.
MAX_BITS = 4
#: First bit and length of each segment.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Generator polynomial of the perfect binary Golay code of 23 bits, 12 of them free.
GOLAY = 0b101011100011
#: Shingles whose bits are counted at once, which bounds the memory of a very long text.
COUNT_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is set if over half of the shingle hashes set it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes split and fold ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], gaps + 1))[: len(words) - size + 1].tolist()
    ends = np.concatenate((gaps, [len(line)]))[size - 1:].tolist()
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNT_AT_ONCE):
        part = hashes[i:i + COUNT_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(0), _fingerprints(batch.column(1), shingle_words)], ["id", "fingerprint"])


@functools.cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the nearest error pattern, and the distance to it."""
    errors, weights = np.zeros(2048, np.int64), np.full(2048, 9, np.int64)
    bits = 1 << np.arange(23)
    patterns = [0, *bits, *(a | b for i, a in enumerate(bits) for b in bits[:i]),
                *(a | b | c for i, a in enumerate(bits) for j, b in enumerate(bits[:i]) for c in bits[:j])]
    patterns = np.array(patterns, np.int64)
    found = _syndrome(patterns)
    errors[found], weights[found] = patterns, np.bitwise_count(patterns)
    return errors, weights


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY << (bit - 11)), rest)
    return rest


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the word, codeword) for every Golay codeword within four bits of each word."""
    errors, weights = _golay_tables()
    s = _syndrome(words)
    index, codes = [np.arange(len(words))], [words ^ errors[s]]
    far = np.flatnonzero(weights[s] == 3)  # only these have codewords at a distance of four
    for bit in range(23):
        turned = words[far] ^ (1 << bit)
        t = _syndrome(turned)
        # A codeword at a distance of four is reached through each of its four wrong bits; keep one.
        lowest = errors[t] | 1 << bit
        new = (weights[t] == 3) & (lowest & -lowest == 1 << bit)
        index.append(far[new])
        codes.append((turned ^ errors[t])[new])
    return np.concatenate(index), np.concatenate(codes)


def file_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the fingerprint, file key) for every file that each fingerprint belongs to."""
    prints = prints.astype(np.uint64)
    index, keys = [], []
    for s, (first, length) in enumerate(SEGMENTS):
        value = (prints >> np.uint64(first) & np.uint64((1 << length) - 1)).astype(np.int64)
        low = prints & np.uint64((1 << first) - 1)
        high = prints >> np.uint64(first + length) if first + length < 64 else np.zeros_like(prints)
        rest = low | high << np.uint64(first)
        for half in range(2):
            i, code = nearby_codewords((rest >> np.uint64(23 * half) & np.uint64((1 << 23) - 1)).astype(np.int64))
            index.append(i)
            keys.append((value[i] << 23 | code) << 4 | (2 * s + half))
    return np.concatenate(index), np.concatenate(keys)


def _file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for i in range(0, len(prints), 2048):
            part = prints[i:i + 2048]
            index, keys = file_keys(part.view(np.uint64))
            yield pa.record_batch([pa.array(keys), pa.array(part[index])], ["key", "fingerprint"])


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among `prints`, one fewer than each group has members.

    Grows each group from one member, comparing only with those that are in no group yet, so a
    dense group is found in a few passes.
    """
    left, links = prints, []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            centre = queue.pop()
            near = np.bitwise_count(left ^ centre) <= max_bits
            if near.any():
                links += [(centre, other) for other in left[near]]
                queue += list(left[near])
                left = left[~near]
    return links


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each file; a partition arrives sorted by key, and a file may span batches."""
    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        a, b = [prints[close]], [prints[close + 1]]
        for i in np.flatnonzero(sizes > 2):
            found = spanning_links(prints[edges[i]:edges[i + 1]], max_bits)
            if found:
                found = np.array(found, np.uint64)
                a.append(found[:, 0])
                b.append(found[:, 1])
        a, b = np.concatenate(a), np.concatenate(b)
        if len(a):
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        prints = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        if not len(keys):
            continue
        tail = int(np.searchsorted(keys, keys[-1]))  # the last file may go on in the next batch
        if tail or (held and held[-1][0][-1] != keys[-1]):
            held.append((keys[:tail], prints[:tail]))
            yield from links(*map(np.concatenate, zip(*held)))
            held = []
        held.append((keys[tail:], prints[tail:]))
    if held:
        yield from links(*map(np.concatenate, zip(*held)))


def _group(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(id, fingerprint) of every document, and (fingerprint, least id, root of its group) of every fingerprint."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}, which the key scheme covers")
    ship_library(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    prints = cut(docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).mapInArrow(
        lambda batches: _fingerprint_batches(batches, shingle_words), f"id {kind}, fingerprint long"))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    files = distinct.select("fingerprint").mapInArrow(_file_batches, "key long, fingerprint long")
    links = files.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _link_batches(batches, max_bits), "a long, b long")
    roots = components(links)
    return prints, cut(distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, fingerprint (hex) and component_id, the smallest id it reaches.

    Null texts count as empty; all texts without words share fingerprint zero, which links like
    any other. Rows with a null id are grouped too but never name a group unless all ids there are
    null. Rows that repeat an id each get a row. An empty table gives an empty result.
    """
    prints, grouped = _group(docs, shingle_words, max_bits, id_col, text_col)
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = grouped.join(names, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of `docs` for each group of near copies, with all its columns.

    It is one with the group's smallest id, or any one where all ids are null. Ids only choose
    within a group: different texts stay, also if they share an id or have none.
    """
    _, grouped = _group(docs, shingle_words, max_bits, id_col, text_col)
    own, first, print_ = (free_name(docs, n) for n in ("own_print", "first_id", "first_print"))
    kept = grouped.groupBy("root").agg(F.min(F.struct(F.col("least").isNull(), "least", "fingerprint")).alias("first")).select(
        F.col("first.least").alias(first), F.col("first.fingerprint").alias(print_))

    @F.arrow_udf("long")
    def printed(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts, shingle_words)

    # Marked as nondeterministic so that the join's filters don't compute it again.
    keyed = docs.withColumn(own, printed.asNondeterministic()(text_or_empty(text_col)))
    same = keyed[id_col].eqNullSafe(kept[first]) & (keyed[own] == kept[print_])
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, own]).drop(own)


def near_copy_groups(spark, base: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near copies they form."""
    return near_copies(table(spark, base, "documents"))
