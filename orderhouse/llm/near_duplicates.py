"""Near-duplicate documents by HyperMinHash sketches.

A document's set of word shingles is hashed into buckets, several times over.
Each bucket keeps its smallest hash as a leading-zero count and a few mantissa
bits.  Documents that agree on a band of neighbouring buckets are candidates.
The share of equal buckets, corrected for chance collisions, estimates their
similarity, and likely pairs are confirmed on their full sets.

Candidates are not paired all with all.  Each band group links its members to
one of them, picked at random, and only documents that this leaves apart are
compared among each other.  In large groups that is not all with all either:
sets are described by how they differ from one central set, and those that are
linked, but not through the centre, share some of their rarest differences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.prefilter import may_match
from orderhouse.llm.stored import stored
from orderhouse.llm.texts import NON_SPACE, RunHashes, find_words, mix, text_blocks, word_hashes
from orderhouse.sources.tables import read_table

SHINGLE_WORDS = 5
# Linked are sets whose intersection is at least this percentage of their union.
SIMILARITY_PERCENT = 75

# 44 bands of 5 buckets: a pair at the threshold agrees on none with a chance of 7 in a million.
REPEATS = 22
BUCKETS = 10
BAND = 5
MANTISSA_BITS = 10
EMPTY = 0xFFFF
# Groups of more documents than this are not paired all with all.
SMALL_GROUP = 32
# Counts of differences that help to tell rare ones from frequent ones, the most frequent first.
KNOWN_COUNTS = 1 << 16
# Estimates below this are more than five standard errors under the threshold.
LEAST_ESTIMATE = 0.58

SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>"
DIFFERENCES = "centre long, doc_id long, component long, far boolean, brief boolean, cost long, slack long, others long, key long"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles of texts ``first`` to ``last``: the text of each, from 0, and its fingerprint."""
    for block in text_blocks(texts):
        codes = NON_SPACE[block.data]
        words = find_words(codes, block.offsets)
        runs, n_words = RunHashes(word_hashes(codes, words)), np.diff(words.bounds)
        windows = np.maximum(n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
        owners = np.repeat(np.arange(len(windows)), windows)
        starts = np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows, windows) + words.bounds[owners]
        values = runs(starts, np.minimum(starts + SHINGLE_WORDS, words.bounds[owners + 1]))
        order = np.lexsort((values, owners))
        owners, values = owners[order], values[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        yield block.first, block.last, owners[new], values[new]


def registers_of(owners: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The compressed minimum of every bucket of ``n`` sets."""
    out = np.empty((n, REPEATS, BUCKETS), np.uint16)
    for k in range(REPEATS):
        x = mix(values + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64))
        bucket = ((x >> np.uint64(32)) * np.uint64(BUCKETS)) >> np.uint64(32)
        least = np.full(n * BUCKETS, 1 << 32, np.uint64)
        np.minimum.at(least, owners * BUCKETS + bucket.astype(np.int64), x & np.uint64(0xFFFFFFFF))
        part, bits = np.frexp(least.astype(np.float64))  # bits: 32 less the leading zeros
        packed = bits * (1 << MANTISSA_BITS) + np.maximum(part * 2 - 1, 0) * (1 << MANTISSA_BITS)
        out[:, k] = np.where(least == 1 << 32, EMPTY, packed).reshape(n, BUCKETS)
    return out.reshape(n, -1)


def band_keys(registers: np.ndarray) -> np.ma.MaskedArray:
    """A 64-bit key of each band; masked where all its buckets are empty."""
    bands = registers.reshape(len(registers), -1, BAND).astype(np.uint64)
    weights = np.random.default_rng(5).integers(1, 2**63, bands.shape[1:], dtype=np.uint64) | np.uint64(1)
    place = np.arange(bands.shape[1], dtype=np.uint64) << np.uint64(40)
    return np.ma.array(mix((mix(bands + np.uint64(1)) * weights).sum(axis=2) + place), mask=(bands == EMPTY).all(axis=2))


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets by rows of registers, without the expected chance collisions."""
    used = (a != EMPTY) | (b != EMPTY)
    n = np.maximum(used.sum(axis=1), 1)
    chance = 2.0 ** -(MANTISSA_BITS + 1)  # two minima share the leading zeros about every second time
    return np.clip(((((a == b) & used).sum(axis=1) / n) - chance) / (1 - chance), 0, 1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, owners, values in shingle_sets(batch.column("text")):
            n = last - first
            size = np.bincount(owners, minlength=n)
            sums = []
            for seed in (1, 2):
                sums.append(np.zeros(n, np.uint64))
                np.add.at(sums[-1], owners, mix(values ^ np.uint64(seed)))
            registers = registers_of(owners, values, n)
            keys = band_keys(registers)
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1) * keys.shape[1], pa.int32()), pa.array(keys.data.view(np.int64).ravel(), mask=keys.mask.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, n), pa.array(size), *(pa.array(s.view(np.int64)) for s in sums),
                 pa.array([r.tobytes() for r in registers], pa.binary()), bands],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches may belong to linked sets."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                for c in ("registers_a", "registers_b"))
        yield batch.select(["a", "b"]).filter(pa.array(estimate(a, b) >= LEAST_ESTIMATE))


@lru_cache(maxsize=64)
def _set_of(text: str) -> np.ndarray:
    return next(shingle_sets(pa.array([text])))[3]


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        linked = []
        for text_a, text_b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
            a, b = _set_of(text_a), _set_of(text_b)
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _differences(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row, size of the centre's set, and keys of the shingles that a set adds to it and of those that it lacks."""
    for row, texts in enumerate(zip(batch.column("text_doc_id").to_pylist(), batch.column("text_centre").to_pylist())):
        own, centre = map(_set_of, texts)
        if len(own) and len(centre):
            name = np.bitwise_xor.reduce(mix(centre))
            yield row, len(centre), *(mix(np.setdiff1d(x, y, assume_unique=True) ^ name) for x, y in ((own, centre), (centre, own)))


def _frequent_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [keys for _, _, *both in _differences(batch) for keys in both]
        keys, times = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)[times > 2]), pa.array(times[times > 2])], names=["key", "times"])


def _rare_differences(known: np.ndarray, times: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """As many of each set's rarest differences as a linked set must share one of.

    With ``a`` shingles added to a centre of ``c`` and ``m`` missing, a set
    costs ``75 a + 100 m``, and is linked with the centre if that is at most
    the slack ``25 c``.  Two sets are linked if 175 times the number of their
    common differences is at least the sum of their costs less the slack.  So
    a set that is ``far``, not linked with the centre, shares differences with
    every set that it is linked with: at least a hundredth of what it costs
    beyond the slack, and more than 1/175 of what the other one costs.  Rows
    that are not ``brief`` are needed only against sets near the centre.

    ``others`` counts the set's differences from this one on.  Sets near the
    centre have one more row, without a key.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, columns = [], []
            for row, size, added, missing in _differences(batch):
                keys = np.concatenate([added, missing])
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                often = np.where(known[place] == keys, times[place], 0)
                keys = keys[np.lexsort((keys, np.arange(len(keys)) >= len(added), often))]
                cost = SIMILARITY_PERCENT * len(added) + 100 * len(missing)
                slack = (100 - SIMILARITY_PERCENT) * size
                far, with_far = cost > slack, cost // (100 + SIMILARITY_PERCENT) + 1
                with_near = -((slack - cost) // 100) if far else with_far
                n = len(keys) - with_near + 1
                place = np.arange(n if far else n + 1)
                brief = place <= len(keys) - max(with_near, with_far)
                taken.append(np.full(len(place), row))
                columns.append((np.full(len(place), far), brief, np.full(len(place), cost), np.full(len(place), slack),
                                len(keys) - place, np.append(keys, np.uint64(0))[place].view(np.int64), place == n))
            if taken:
                *plain, keys, none = map(np.concatenate, zip(*columns))
                of = batch.select(["centre", "doc_id", "component"]).take(pa.array(np.concatenate(taken)))
                yield pa.RecordBatch.from_arrays([*of.columns, *map(pa.array, plain), pa.array(keys, mask=none)],
                                                 names=[*of.schema.names, "far", "brief", "cost", "slack", "others", "key"])
    return rows


def _texts(documents: DataFrame, needed: DataFrame) -> DataFrame:
    return stored(may_match(documents.where("text is not null").select("doc_id", "text"), needed, "doc_id").join(needed, "doc_id"))


def _around_centres(groups: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links with the centres of large ``groups``, and pairs ``a, b`` that hold all other links between components."""
    # Groups with members in common share a centre: each document has a favourite, each group takes the commonest.
    weights = groups.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    heaviest = groups.join(weights, "doc_id").groupBy("band").agg(F.max(F.struct("weight", "doc_id")).alias("heaviest"))
    favourites = groups.join(heaviest, "band").groupBy("doc_id").agg(F.max("heaviest").alias("favourite"))
    centres = groups.join(favourites, "doc_id").groupBy("band").agg(F.mode("favourite.doc_id").alias("centre"))
    members = stored(groups.join(centres, "band").select("centre", "doc_id", "component").distinct())
    texts = _texts(documents, members.select(F.explode(F.array("centre", "doc_id")).alias("doc_id")).distinct())
    both = members.join(texts.toDF("centre", "text_centre"), "centre").join(texts.toDF("doc_id", "text_doc_id"), "doc_id")

    counts = both.mapInArrow(_frequent_differences, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    most = counts.orderBy(F.desc("times"), "key").limit(KNOWN_COUNTS).collect()
    known = sorted((r.key % 2**64, r.times) for r in most) or [(0, 0)]
    keys, times = np.array([k for k, _ in known], np.uint64), np.array([n for _, n in known])
    rare = stored(both.mapInArrow(_rare_differences(keys, times), DIFFERENCES))

    near = rare.where("key is null and doc_id <> centre").select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
    mixed = rare.where("key is not null").groupBy("key").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.max("far").alias("any")).where("x <> y and any").select("key")
    shared = stored(rare.join(mixed, "key"))
    one, other = shared.where("far").alias("one"), shared.where("brief").alias("other")
    pairs = one.join(other, F.expr(f"""
        one.key = other.key and one.component <> other.component and (not other.far or one.doc_id < other.doc_id)
        and least(one.others, other.others) * {100 + SIMILARITY_PERCENT} >= one.cost + other.cost - one.slack"""))
    return near.distinct(), pairs.select(
        F.least("one.doc_id", "other.doc_id").alias("a"), F.greatest("one.doc_id", "other.doc_id").alias("b"))


def _links(pairs: DataFrame, sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that are linked."""
    def side(table: DataFrame, name: str, column: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), F.col(column).alias(f"{column}_{name}"))

    def ends(of: DataFrame) -> DataFrame:
        return of.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    sized = may_match(sketches.select("doc_id", F.struct("n_shingles", "registers").alias("sketch")), ends(pairs), "doc_id")
    near = pairs.join(side(sized, "a", "sketch"), "a").join(side(sized, "b", "sketch"), "b").where(
        F.least("sketch_a.n_shingles", "sketch_b.n_shingles") * 100 >=
        F.greatest("sketch_a.n_shingles", "sketch_b.n_shingles") * SIMILARITY_PERCENT)
    likely = stored(near.select("a", "b", F.col("sketch_a.registers").alias("registers_a"),
                                F.col("sketch_b.registers").alias("registers_b")).mapInArrow(_likely, "a long, b long"))
    needed = ends(likely)
    texts = _texts(documents, needed)
    both = likely.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(_confirmed, "a long, b long").distinct())


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for each end of ``edges`` (``a, b``); a component is its smallest node.

    Every round joins each node with a neighbour that is the smallest under a
    new order, and goes on with the joined nodes, so long chains shrink as
    quickly as stars.  The rounds are then followed from the last and smallest
    one back to the first.
    """
    rounds = []
    while not edges.isEmpty():
        order = F.lit(int(mix(np.array([len(rounds) + 1], np.uint64))[0] >> np.uint64(1)))
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        least = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(order)).alias("least"))
        to = F.least("least", F.col("a").bitwiseXOR(order)).bitwiseXOR(order)
        joined = stored(least.select(F.col("a").alias("node"), to.alias("to")))
        rounds.append(joined)
        edges = stored(edges.join(joined.toDF("a", "a_to"), "a").join(joined.toDF("b", "b_to"), "b")
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).where("a <> b").distinct())
    labels = edges.toDF("node", "at")  # no edges are left
    for joined in reversed(rounds):
        labels = joined.join(labels.toDF("to", "at"), "to", "left").select("node", F.coalesce("at", "to").alias("at"))
    labels = stored(labels)
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")


def find_components(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents``.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words than a shingle is one shingle; null and empty texts have
    none and are linked with nothing.  ``component_id`` is the smallest
    ``doc_id`` that links lead to.  Rows that share a ``doc_id`` belong
    together; rows without one are not compared and have no component.
    """
    documents = documents.select("doc_id", "text")
    sketches = stored(documents.mapInArrow(_sketch, SKETCHES))
    # Copies of one set are one node from here on, named after its smallest document.
    sets = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
                  .agg(F.min("doc_id").alias("doc_id")))
    nodes = stored(sketches.join(sets.select("doc_id", "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "left_semi"))
    members = nodes.select("doc_id", "n_shingles", F.explode("bands").alias("band")).where("band is not null")
    centres = members.groupBy("band").agg(
        F.min(F.col("doc_id").bitwiseXOR(F.col("band"))).alias("least"), F.count("*").alias("n")).where("n > 1")
    grouped = stored(members.join(centres, "band").select(
        "band", "doc_id", "n_shingles", F.col("least").bitwiseXOR(F.col("band")).alias("centre")))
    pair = (F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
    stars = stored(grouped.where("doc_id <> centre").select(*pair).distinct())
    links = _links(stars, nodes, documents)

    parts = connected(links)
    apart = grouped.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    mixed = apart.groupBy("band").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n")).where("x <> y").select("band", "n")
    apart = stored(apart.join(mixed, "band"))
    large, small = apart.where(F.col("n") > SMALL_GROUP), apart.where(F.col("n") <= SMALL_GROUP).drop("n")
    others = small.toDF("band", "other", "other_size", "other_component")
    alike = (F.least("n_shingles", "other_size") * 100 >= F.greatest("n_shingles", "other_size") * SIMILARITY_PERCENT)
    rest = small.join(others, "band").where("component <> other_component and doc_id < other").where(alike).select(
        F.col("doc_id").alias("a"), F.col("other").alias("b"))
    if not large.isEmpty():
        near, pairs = _around_centres(large, documents)
        links, rest = links.union(near), rest.union(pairs)
    rest = rest.distinct().join(stars, ["a", "b"], "left_anti")
    parts = connected(links.union(_links(rest, nodes, documents)))

    of_sets = sets.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    return sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(
        stored(of_sets), ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents of ``folder``: ``doc_id, n_shingles, component_id, kept``."""
    found = find_components(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates; all columns stay."""
    found = find_components(documents).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti")
