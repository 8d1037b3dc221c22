"""Exact n-gram Jaccard join by vertical partitioning.

All word n-grams stand in one global order, which is cut into fragments.

1. *Candidates.* Documents with many n-grams of their own are similar to none and left out.
   Of the rest, two documents that are similar enough share one of the rarest n-grams of
   each. A passage that many documents share doesn't make candidates of them, since its
   n-grams are frequent and come last.
2. *Overlaps.* Candidates form families. Within a family, the overlap of every pair is
   counted for one fragment after the other and summed per pair. A large family is cut
   into blocks. Only sets that stay outside its largest group meet all other blocks.
3. *Groups.* The links join into connected components. A task returns links enough to
   connect what is connected, not all pairs.

Documents with equal n-gram sets are one node throughout, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.components import connected_components
from gridlake.llm.storage import BROADCAST_ROWS, small_side, stored
from gridlake.llm.terms import mix, ngram_hashes, sorted_distinct, word_hashes

# Sets that one side of a comparison task holds at most, about.
BLOCK_SETS = 512
# N-grams of one fragment when overlaps are counted.
FRAGMENT_NGRAMS = 4096


def text_ngrams(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct n-gram hashes of a text: ASCII letters in lower case, words between
    ASCII white space."""
    return sorted_distinct(ngram_hashes(word_hashes((text or b"").lower().split()), width))


def _set_id(ngrams: np.ndarray) -> int:
    return int(mix(np.array([ngrams.sum(dtype=np.uint64) ^ np.uint64(len(ngrams))])).view(np.int64)[0])


def ngram_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles and set_id (null for an empty set) of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                ngrams = text_ngrams(text, width)
                sizes.append(len(ngrams))
                ids.append(_set_id(ngrams) if len(ngrams) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                                             ["doc_id", "n_shingles", "set_id"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(describe, "doc_id long, n_shingles long, set_id long")


def sets_with_company(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """set_id and a doc_id of every set that may have a similar one.

    A set has at most 100 - ``percent`` percent of its n-grams to itself if another one is
    similar enough. Its own n-grams are counted fragment by fragment and summed; part of the
    order is enough to leave out nearly all texts that share only passages with others."""
    part = min(1.0, 2.5 * (100 - percent) / 100)
    end = np.array([min(2 ** 64 - 1, int(part * 2 ** 64))], np.uint64)

    def first_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owned: dict[int, np.ndarray] = {}
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                ngrams = text_ngrams(text, width)
                if len(ngrams):
                    owned[_set_id(ngrams)] = ngrams[:np.searchsorted(ngrams, end)[0]]
            if owned:
                owner = np.repeat(np.fromiter(owned, np.int64), [len(v) for v in owned.values()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(list(owned.values())).view(np.int64)), pa.array(owner)], ["ngram", "set_id"])

    owners = (docs.select(F.col("text").cast("string")).mapInArrow(first_fragments, "ngram long, set_id long")
              .groupBy("ngram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last")))
    own = owners.where("set_id = last").groupBy("set_id").agg(F.count("*").alias("own"))
    return (sets.where("set_id IS NOT NULL").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
            .join(own, "set_id", "left").where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n_shingles"))
            .select("set_id", "doc_id"))


def candidate_links(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Tie every set to the sets that may be similar, over the rarest n-grams of each.

    Two sets that are similar enough miss at most 100 - ``percent`` percent of their n-grams
    in each other. So in one order of all n-grams, they meet within the first so many and one
    more of both. With rare n-grams first, a passage that many sets share ties none of them
    that has enough other text. Each n-gram ties the sets that have it among their rarest to
    the smallest of them, not in pairs."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[int, np.ndarray] = {}
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                ngrams = text_ngrams(text, width)
                if len(ngrams):
                    held[_set_id(ngrams)] = ngrams
            if held:
                sizes = [len(v) for v in held.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(list(held.values())).view(np.int64)),
                     pa.array(np.repeat(np.fromiter(held, np.int64), sizes)),
                     pa.array(np.repeat(np.array(sizes, np.int32), sizes))], ["ngram", "set_id", "size"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(members, "ngram long, set_id long, size int")
    # Stored, so that both sides of a join are shuffled and Spark can split a frequent n-gram.
    uses = stored(rows.groupBy("ngram").agg(F.count("*").alias("uses")).where("uses > 1"))
    rarest_first = Window.partitionBy("set_id").orderBy("uses", "ngram")
    rarest = stored(rows.join(uses, "ngram", "left").withColumn("place", F.dense_rank().over(rarest_first))
                    .where(F.col("place") <= F.floor((100 - percent) * F.col("size").cast("long") / 100) + 1)
                    .where("uses > 1").select("ngram", "set_id").distinct())
    meeting = stored(rarest.groupBy("ngram").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
                     .where("first != last").select("ngram", "first"))
    return (rarest.join(meeting, "ngram").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
            .where("a != b").distinct())


def pair_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every pair of sets, summed over fragments of the n-gram order."""
    sizes = [len(s) for s in sets]
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = uses > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), FRAGMENT_NGRAMS):
        low, high = np.searchsorted(column, [start, start + FRAGMENT_NGRAMS])
        fragment = np.zeros((len(sets), FRAGMENT_NGRAMS), np.float32)
        fragment[row[low:high], column[low:high] - start] = 1
        overlap += fragment @ fragment.T
    return overlap


def connecting_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets which a chain of similar pairs among them connects."""
    sizes = np.array([len(s) for s in sets], np.float64)
    overlap = pair_overlaps(sets).astype(np.float64)
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        lower = np.where(linked, root[None, :], len(sets)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    apart = root != np.arange(len(sets))
    return ids[apart], ids[root[apart]]


def compare_sets(docs: DataFrame, dealt: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between similar sets that meet in a task.

    ``dealt`` has doc_id, set_id, root (the family) and the numbers of the tasks that get the set."""

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = [text_ngrams(t, width) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            same = [len(g) > 0 and _set_id(g) == i for g, i in zip(ngrams, batch.column(1).to_pylist())]
            rest = pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([g.tobytes() for g in ngrams], pa.binary())],
                ["set_id", "root", "tasks", "ngrams"])
            yield rest.filter(pa.array(same, pa.bool_()))

    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        blobs = table.column("ngrams").to_pylist()
        a, b = connecting_links(ids, [np.frombuffer(blobs[k], np.uint64) for k in first], percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    numbers = dealt.agg(F.sum(F.size("tasks") + 3)).first()[0] or 0
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .join(F.broadcast(dealt) if numbers <= 4 * BROADCAST_ROWS else dealt, "doc_id").select("text", "set_id", "root", "tasks"))
    return (texts.mapInArrow(read_sets, "set_id long, root long, tasks array<long>, ngrams binary")
            .select("set_id", "root", F.explode("tasks").alias("task"), "ngrams")
            .groupBy("root", "task").applyInArrow(compare, "a long, b long"))


def deal_rest(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Deal out what is still to be compared in families of several blocks.

    Sets of a family's largest group are connected already. Each other set is compared with
    the whole family: the others fill the first blocks, and each of these meets all blocks."""
    placed = (members.where("blocks > 1").join(groups.withColumnRenamed("root", "group"), F.col("set_id") == F.col("node"), "left")
              .select("doc_id", "set_id", "root", F.coalesce("group", "set_id").alias("group")))
    largest = (placed.groupBy("root", "group").agg(F.count("*").alias("n"))
               .groupBy("root").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("n"))
               .where("n > top.n")
               .select("root", F.col("top.group").alias("main"), F.ceil(F.col("top.n") / BLOCK_SETS).alias("main_blocks"),
                       F.ceil((F.col("n") - F.col("top.n")) / BLOCK_SETS).alias("rest_blocks")))
    joined = placed.join(largest, "root").withColumn("blocks", F.expr("rest_blocks + main_blocks"))
    own = F.expr("""IF(group = main, rest_blocks + pmod(xxhash64(set_id), main_blocks), pmod(xxhash64(set_id), rest_blocks))""")
    tasks = F.expr("""transform(filter(sequence(0L, IF(group = main, rest_blocks, blocks) - 1), other -> other != own),
                                other -> least(own, other) * blocks + greatest(own, other))""")
    return joined.withColumn("own", own).select("doc_id", "set_id", "root", tasks.alias("tasks"))


def similar_sets(docs: DataFrame, sets: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the sets of each family, and give every linked set the smallest one it reaches.

    A family of several blocks is cut into blocks twice, by different hashes. Near copies of
    one text find together in this way, at a cost that grows with their number. Then the sets
    outside the largest group are compared with all others, so that no link is lost."""
    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    members = stored(sets.select("set_id", "doc_id").join(families, F.col("set_id") == F.col("node"))
                     .groupBy("set_id", "root").agg(F.min("doc_id").alias("doc_id")).join(blocks, "root"))
    twice = F.expr("""IF(blocks = 1, array(0L), array(pmod(xxhash64(set_id), blocks),
                                                      blocks + pmod(xxhash64(set_id, 'again'), blocks)))""")
    groups = connected_components(compare_sets(
        docs, members.select("doc_id", "set_id", "root", twice.alias("tasks")), width, percent))
    rest = stored(deal_rest(members, groups))
    if rest.isEmpty():
        return groups
    found = compare_sets(docs, rest, width, percent)
    return connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found))


def similarity_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that chains of near copies connect.

    Two documents are linked when their sets of distinct ``width``-word n-grams have a
    Jaccard similarity of at least ``percent`` / 100. A text of fewer words is one n-gram.

    Returns one row per row of ``docs`` (of which only ``doc_id`` and ``text`` are read):
    ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the smallest doc_id
    reachable by links. Null, empty and blank texts have an empty set and are linked with
    nothing. Repeated rows stay, in one group. A row without doc_id belongs to the group of
    its equal texts, but links no other texts. Links are exact up to equal 64-bit hashes."""
    sets = stored(ngram_sets(docs, width))
    company = stored(sets_with_company(docs, sets, width, percent).select("doc_id").distinct())
    close = docs.select("doc_id", "text").join(small_side(company), "doc_id")
    families = stored(connected_components(candidate_links(close, width, percent)))
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    groups = similar_sets(docs, sets, families, width, percent)
    placed = (sets.join(groups, F.col("set_id") == F.col("node"), "left")
              .select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("group")))
    first = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return (placed.join(first, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")))


def near_copy_groups(spark, data_dir: str) -> DataFrame:
    """Group the documents that share nine tenths of their three-word n-grams."""
    return similarity_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest doc_id.

    All columns of ``docs`` are returned. Rows without doc_id stay. Of rows that repeat
    one doc_id, one stays."""
    groups = stored(similarity_groups(docs, width, percent))
    dropped = stored(groups.where("doc_id != component_id").select("doc_id").distinct())
    repeated = stored(groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    rest = docs.join(small_side(dropped), "doc_id", "left_anti").select(*docs.columns)
    once = rest.join(small_side(repeated), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return rest.join(small_side(repeated), "doc_id", "left_anti").select(*docs.columns).unionByName(once)
