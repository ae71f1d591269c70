"""Near-duplicate documents: MinHash bands, star-shaped candidates, exact links.

1. Documents with equal shingle sets are one class, represented by the smallest
   id; only representatives go on.
2. Each representative gets one key per band.  In a bucket of equal keys every
   member is paired with the bucket's smallest id only, so a bucket of n
   gives n - 1 candidates, not n * (n - 1) / 2.
3. Candidates are confirmed on their full sets, and links form components.
4. A member may resemble another member and not the bucket's smallest id.
   Buckets that still hold several components are therefore compared in full,
   in blocks of bounded size inside tasks; only links that join components
   leave a task.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.components import connected_components
from subscope.llm.frames import map_rows, marks, written
from subscope.llm.minhash import band_keys
from subscope.llm.words import shingle_set

# A block of a bucket has about so many shingles and documents at most.
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCUMENTS = 2048


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bands: int = 32, rows: int = 5) -> DataFrame:
    """The near-duplicate component of every document.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored.  Two documents are linked if their sets of distinct shingles,
    with A-Z lower-cased, have ``100 * intersection >= percent * union``.
    With the default bands a pair at 80 percent is missed by all buckets with
    a probability of about 3 in a million.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    reachable ``doc_id``) and ``kept`` (whether the document is that one).
    Null, empty and blank texts have no shingles and stay alone.  Rows that
    repeat a ``doc_id`` get a row each; if their texts differ, the links of one of
    them count for the id.  A
    row without ``doc_id`` is kept, without a component, and is linked with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def scan():
        def one(doc_id, text):
            shingles = shingle_set(text, shingle_words)
            yield (doc_id, len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(),
                   band_keys(shingles, bands, rows).view(np.int64))
        return one

    scanned = written(map_rows(docs, scan, "doc_id long, n_shingles long, digest binary, keys array<long>"),
                      "signatures")
    linkable = F.col("n_shingles").__gt__(0) & F.col("doc_id").isNotNull()
    # Groups are written before their members join them: adaptive execution
    # splits a hot group only between two plain inputs.
    classes = written(scanned.where(linkable).groupBy("digest").agg(F.min("doc_id").alias("class_id")), "groups")
    members = written(
        scanned.where(linkable).join(classes, "digest")
        .select("doc_id", "n_shingles", "class_id",
                F.when(F.col("doc_id") == F.col("class_id"), F.col("keys")).alias("keys")), "classes")
    banded = members.where("keys is not null").select(
        F.col("doc_id").alias("id"), "n_shingles", F.explode("keys").alias("key"))

    hubs = written(banded.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
                   .where("hub < last").select("key", "hub"), "hubs")
    shared = written(banded.join(hubs, "key"), "buckets")
    # Sets of too different sizes can't be that similar, so theirs need not travel.
    sizes = members.where("keys is not null").select(F.col("doc_id").alias("hub"), F.col("n_shingles").alias("hub_size"))
    stars = written(
        shared.where("id <> hub").select("id", "hub", "n_shingles").distinct().join(sizes, "hub")
        .where(f"100 * least(n_shingles, hub_size) >= {percent} * greatest(n_shingles, hub_size)")
        .select("id", "hub").distinct(), "stars")
    wanted = written(shared.select("id").distinct(), "wanted")
    marked = docs.sparkSession.sparkContext.broadcast(marks(wanted, "id"))

    def full_set():
        held = marked.value
        return lambda doc_id, text: ([(doc_id, shingle_set(text, shingle_words).tobytes())]
                                     if doc_id is not None and doc_id in held else [])

    sets = written(
        map_rows(docs, full_set, "id long, shingles binary").join(wanted, "id", "left_semi").join(
            members.where("keys is not null").select(F.col("doc_id").alias("id"), "n_shingles"), "id")
        .where(F.octet_length("shingles") == 8 * F.col("n_shingles")).drop("n_shingles")
        .dropDuplicates(["id"]), "sets")

    def confirm():
        def one(a, b, first, second):
            x, y = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    yield a, b
        return one

    pairs = (stars.join(sets, "id").withColumnRenamed("shingles", "first")
             .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("second")), "hub")
             .select("id", "hub", "first", "second"))
    links = written(map_rows(pairs, confirm, "a long, b long"), "confirmed")
    components = connected_components(links)

    rest = written(_links_between_members(shared, components, sets, percent), "rest")
    merged = connected_components(rest).select(F.col("id").alias("component"), F.col("component").alias("into"))
    every = members.where("keys is not null").select(F.col("doc_id").alias("id")).distinct()
    components = (every.join(components, "id", "left")
                  .select("id", F.coalesce("component", "id").alias("component"))
                  .join(merged, "component", "left").select("id", F.coalesce("into", "component").alias("component")))

    found = (members.join(components.withColumnRenamed("id", "class_id"), "class_id")
             .select("doc_id", "n_shingles", F.col("component").alias("component_id")))
    alone = scanned.where(~F.coalesce(linkable, F.lit(False))).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _links_between_members(shared: DataFrame, components: DataFrame, sets: DataFrame,
                           percent: int) -> DataFrame:
    """Pairs of components joined by two members of a bucket, besides its smallest id."""
    labelled = shared.join(components, "id", "left").select(
        "key", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    # A pair was compared already; three or more members in several components
    # are open.  Bands often repeat a bucket: equal ones are compared once.
    open_buckets = (
        labelled.groupBy("key").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
        .where("n > 2 and low < high")
        .groupBy("n", "x", "y").agg(F.min("key").alias("key"), F.first("shingles").alias("shingles"))
        .select("key", F.ceil(F.greatest(F.col("shingles") / BLOCK_SHINGLES,
                                         F.col("n") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")))
    # Every two blocks of a bucket meet in one group, and each block with itself.
    blocked = (
        labelled.join(open_buckets, "key")
        .withColumn("own", F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(sets, "id"))

    def compare(group: pa.Table) -> pa.Table:
        found = _joined_labels([np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()],
                               group.column("component").to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return blocked.groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")


def _joined_labels(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of labels that have linked sets; one for each join is enough."""
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    # A shingle of one set only can't be in common.
    common = ~(new & np.append(new[1:], True))
    owner, column = owner[common], np.cumsum(new[common]) - 1
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (start, start + width))
        present = np.zeros((len(sets), width), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        both += present @ present.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    linked &= labels[:, None] != labels[None, :]
    parent: dict[int, int] = {}

    def root(label: int) -> int:
        while parent.get(label, label) != label:
            label = parent[label]
        return label

    found = []
    for i, j in zip(*(x.tolist() for x in np.nonzero(np.triu(linked))), strict=True):
        a, b = root(int(labels[i])), root(int(labels[j]))
        if a != b:
            parent[max(a, b)] = min(a, b)
            found.append((a, b))
    return found


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each component the smallest id stays.

    Takes the options of :func:`near_duplicates` and returns the columns of
    ``docs``.  Of rows that repeat a ``doc_id`` one stays.
    """
    kept = near_duplicates(docs, **options).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
