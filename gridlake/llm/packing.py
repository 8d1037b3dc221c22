"""Pack tokenized documents into sequences of a fixed length by local search.

Whole documents go into as few sequences as can be found. Only documents that are longer
than a sequence are cut: their last pieces fill sequences of their own, and the rest is
packed like a short document.

The pieces are dealt into groups of a bounded size. Each group starts from a best-fit
packing and improves it by moves and exchanges between underfull bins. Bins that stay
loose are dealt together in the next round, so that space left over in different groups
meets, until they fit in one group or no longer get fewer.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored
from gridlake.llm.tokenizing import load_encoding, rank_file, token_ids

SEQUENCE_TOKENS = 2048
# Pieces that one task packs at once.
GROUP_PIECES = 20_000
# Bins with at least this share of free space are packed again in the next round.
LOOSE_SHARE = 1 / 64
# Underfull bins that one bin tries to give its pieces to before the search goes on.
SEARCH_BINS = 256


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest piece first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit k is set if some bin has k tokens of free space
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        size = lengths[piece]
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            target = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, target = capacity, len(bins)
            bins.append([])
        bins[target].append(piece)
        with_space[space - size].append(target)
        spaces |= 1 << (space - size)
    return bins


class LocalSearch:
    """Exchanges between underfull bins, each of which raises the sum of squared fills.

    A step takes tokens from the emptiest bin and gives them to a fuller one: it moves a
    piece, exchanges a piece for a shorter one, or two pieces for one shorter than both
    together. The emptiest bin thus gets emptier until it is gone."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]]):
        self.lengths = lengths
        self.content = [sorted((lengths[k], k) for k in b) for b in bins]
        self.free = [capacity - sum(lengths[k] for k in b) for b in bins]
        self.capacity = capacity

    def _give(self, source: int, target: int, pieces: list[tuple[int, int]], back: tuple[int, int] | None) -> None:
        for piece in pieces:
            self.content[source].remove(piece)
            insort(self.content[target], piece)
        if back:
            self.content[target].remove(back)
            insort(self.content[source], back)
        shifted = sum(p[0] for p in pieces) - (back[0] if back else 0)
        self.free[source] += shifted
        self.free[target] -= shifted

    def _step(self, source: int, targets: list[int]) -> bool:
        """Make the step that shifts most tokens out of ``source``; False if there is none."""
        own = self.content[source]
        offers = [[p] for p in own] + [[a, b] for i, a in enumerate(own[:16]) for b in own[i + 1:16]]
        best, step = 0, None
        for target in targets:
            space, held = self.free[target], self.content[target]
            if space <= best:
                continue
            for offer in offers:
                size = sum(p[0] for p in offer)
                if len(offer) == 1 and best < size <= space:
                    best, step = size, (target, offer, None)
                at = bisect_left(held, (max(size - space, 1), -1))
                if at < len(held) and size - held[at][0] > best:
                    best, step = size - held[at][0], (target, offer, held[at])
        if step:
            self._give(source, *step)
        return step is not None

    def run(self) -> list[list[int]]:
        order = sorted((k for k, f in enumerate(self.free) if f), key=lambda k: -self.free[k])
        space = sum(self.free[k] for k in order)
        for at, source in enumerate(order):
            # What the source holds must fit into the space of the other bins.
            if self.capacity - self.free[source] > space - self.free[source]:
                break
            targets = order[at + 1:at + 1 + SEARCH_BINS]
            while self.content[source] and self._step(source, targets):
                pass
            space -= self.free[source]
        return [[k for _, k in b] for b in self.content if b]


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers with at most ``capacity`` tokens each."""
    return LocalSearch(lengths, capacity, best_fit(lengths, capacity)).run()


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Pieces of a sequence follow each other without gaps from offset 0. Other columns pass
    through. Where several packings are equally good, any of them may result."""
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*columns).withColumn("_row", F.monotonically_increasing_id()))
    done = [rows.where(F.col("length") == capacity)
            .select(*columns, F.col("_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    loose = rows.where(F.col("length") < capacity).withColumn("_bin", F.lit(None).cast("long"))
    schema = loose.withColumn("_offset", F.lit(0).cast("long")).withColumn("_free", F.lit(0)).schema
    count, number = loose.count(), 0
    while count:
        groups = -(-count // GROUP_PIECES)
        base = -(number << 56) - 1

        def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            lengths = frame["length"].tolist()
            bins = pack_lengths(lengths, capacity)
            before = frame.groupby("_bin", sort=False).indices
            if 0 < len(before) <= len(bins):
                bins = [list(b) for b in before.values()]
            ids, offsets, free = (np.zeros(len(frame), np.int64) for _ in range(3))
            for k, members in enumerate(bins):
                ends = np.cumsum([lengths[m] for m in members])
                ids[members] = base - (int(key[0]) << 24) - k
                offsets[members] = ends - [lengths[m] for m in members]
                free[members] = capacity - ends[-1]
            return frame.assign(_bin=ids, _offset=offsets, _free=free)

        # Pieces of one bin stay together, so that a group can keep its earlier packing.
        group = F.pmod(F.xxhash64(F.coalesce("_bin", "_row")), F.lit(groups))
        packed = stored(loose.groupBy(group.alias("_group")).applyInPandas(pack, schema))
        again = F.col("_free") >= max(1, int(capacity * LOOSE_SHARE))
        rest = packed.where(again).count() if groups > 1 else 0
        last = not 0 < rest < count
        settled = packed if last else packed.where(~again)
        done.append(settled.select(*columns, F.col("_bin").alias("sequence_id"), F.col("_offset").alias("offset")))
        if last:
            break
        loose, count, number = packed.where(again).drop("_offset", "_free"), rest, number + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None,
                 end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize each text, end it with ``end_id`` and cut what is longer than ``capacity``.

    Returns per piece: doc_id, piece (from 0), start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers) and, if asked for, those bytes as ``ids``. All pieces but
    the first are ``capacity`` tokens long. A null text is an empty one, of one token."""
    path = vocabulary or rank_file()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    content = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(content), content)[:len(names)])
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)], names)

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
                              + ", ids binary" * with_ids)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_pieces(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")))
