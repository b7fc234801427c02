"""Spelling variants: words one edit apart, and the common form that a rare one stands for.

Words are stored as tries, one from their beginnings and one from their ends.
A row of the frontier is a word, the spelling looked for, how much of it has
been followed, and the node reached.  Each round joins the frontier with the
table of edges: a word tries one edit where its own path branches off, and
from there the rest must be followed exactly.  States that reach the end of a
word are neighbours.

An edit leaves one half of a word whole.  So the first trie is searched from
each word's middle onwards and takes edits in its second half, the other trie
takes those in the first.  Nodes exist only where words part or end, so the
number of rounds depends on how often words part, not on how long they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.prefilter import may_match
from orderhouse.llm.stored import stored
from orderhouse.llm.texts import byte_hashes, mix
from orderhouse.sources.tables import read_table

LETTERS = "A-Za-z\\u00C0-\\u00FF"
MIN_LENGTH = 7
MIN_COUNT = 2

# A neighbour must be this many times as common to be the form of a word.
FORM_RATIO = 10

# One run of letters in this many loses a letter, to make up for misspellings that the texts lack.
ERROR_RATE = 31

# Bits of the table of branching nodes that tasks share, 8 MB; with more nodes, some that do not branch count as such.
NODE_BITS = 1 << 26


def ascii_lower(column: Column) -> Column:
    """Lower-case A to Z only."""
    letter_by_letter = F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(column) == F.char_length(column), F.lower(column)).otherwise(letter_by_letter)


def misspelt(run: Column, doc_id: Column) -> Column:
    """Delete a letter from one run in ``ERROR_RATE``, chosen by a checksum of id and run."""
    seed = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run))
    place = (seed % F.char_length(run)).cast("int")
    return F.when(seed % ERROR_RATE == 0, F.concat(F.substring(run, F.lit(1), place), F.substring(
        run, place + 2, F.char_length(run)))).otherwise(run)


def count_words(documents: DataFrame, change: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """``word, n``: runs of Latin letters of at least ``MIN_LENGTH`` that occur ``MIN_COUNT`` times in all texts.

    ``change`` may alter each run, given it and the document's id, before it is
    counted.
    """
    pattern = F.lit(f"(?<![{LETTERS}])[{LETTERS}]{{{MIN_LENGTH},}}")
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", pattern, F.lit(0))).alias("run"))
    runs = runs.select("doc_id", ascii_lower(F.col("run")).alias("run"))
    word = change(F.col("run"), F.col("doc_id")) if change else F.col("run")
    return (runs.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where((F.col("n") >= MIN_COUNT) & (F.char_length("word") >= MIN_LENGTH)))


def _prefixes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For both tries, the nodes of all words from where an edit may first be looked for.

    Yields the word's row, the depth, the node, the next letter (0 at the end)
    and whether the trie is that of reversed words.
    """
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    ends = np.cumsum(sizes)
    for backward in (False, True):
        codes = letters[::-1] if backward else letters
        starts = len(letters) - ends if backward else ends - sizes
        # Words one letter shorter start their search one node earlier.
        first = sizes // 2 if backward else (sizes - 1) // 2
        many = sizes - first + 1
        row = np.repeat(np.arange(len(sizes)), many)
        depth = np.arange(len(row)) - np.repeat(np.cumsum(many) - many - first, many)
        at = starts[row] + depth
        node = mix(byte_hashes(codes)(starts[row], at) ^ np.uint64(1 + backward))
        following = np.where(depth < sizes[row], np.append(codes, 0)[at], 0)
        yield row, depth, node, following, np.full(len(row), backward)


def _node_bits(words: DataFrame) -> np.ndarray:
    """A bit for each node where words part, or where one ends and another goes on."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, node, following, _ in _prefixes(batch.column("word")):
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(following.astype(np.int32))], names=["node", "next"])

    branching = words.select("word").mapInArrow(nodes, "node long, next int").groupBy("node").agg(
        F.min("next").alias("low"), F.max("next").alias("high")).where("low < high")
    place = F.pmod("node", F.lit(NODE_BITS))
    masks = branching.groupBy(F.shiftright(place, 6).alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("mask")).toArrow()
    bits = np.zeros(NODE_BITS // 64, np.int64)
    bits[masks["slot"].to_numpy()] = masks["mask"].to_numpy()
    return bits


def _paths(words: DataFrame) -> DataFrame:
    """``word, n, backward, depth, next_depth, node, next_node``: each word's way through both tries.

    ``word`` is reversed in the second trie.  Where a word ends at a node that
    others go on from, there is no next one; other ends have no row.
    """
    bits = _node_bits(words)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, depth, node, following, backward in _prefixes(batch.column("word")):
                place = node & np.uint64(NODE_BITS - 1)
                branches = (bits[place >> np.uint64(6)] >> (place & np.uint64(63)).astype(np.int64)) & 1
                kept = np.flatnonzero((branches == 1) | (following == 0))
                last = following[kept] == 0
                columns = [*(c.take(pa.array(row[kept])) for c in batch.columns), pa.array(backward[kept])]
                for values in (depth[kept].astype(np.int32), node[kept].view(np.int64)):
                    columns += [pa.array(values), pa.array(np.roll(values, -1), mask=last)]
                ways = pa.RecordBatch.from_arrays(columns, names=["word", "n", "backward", "depth", "next_depth", "node", "next_node"])
                yield ways.filter(pa.array(branches[kept] == 1))

    found = words.select("word", "n").mapInArrow(
        paths, "word string, n long, backward boolean, depth int, next_depth int, node long, next_node long")
    return found.withColumn("word", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))


def _rest(column: str | Column, start: Column) -> Column:
    return F.substring(column, start + 1, F.lit(2**31 - 1))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of ``words`` (``word, n``, no word twice) one edit apart, in both orders.

    An edit inserts, deletes or replaces one character.  Words may have any
    letters up to U+00FF and at least two of them.
    """
    paths = stored(_paths(words))
    label = F.substring("word", F.col("depth") + 1, F.col("next_depth") - F.col("depth"))
    edges = stored(paths.where("next_node is not null").select("node", label.alias("label"), F.col("next_node").alias("child")).distinct())

    # A letter is put between head and rest, where it replaces the skipped one if there is one.
    depth, size = F.col("depth"), F.char_length("word")
    middle = F.when(F.col("backward"), size - F.floor(size / 2)).otherwise(F.floor(size / 2))
    following = F.when(depth < size, F.substring("word", depth + 1, F.lit(1)))
    edits = F.array(F.struct(F.lit("").alias("skipped"), _rest("word", depth).alias("rest")),
                    F.struct(following.alias("skipped"), _rest("word", depth + 1).alias("rest")))
    own = paths.where(depth >= middle).select(
        "n", "backward", "node", "depth", F.substring("word", F.lit(1), depth).alias("head"), F.inline(edits))
    letters = edges.select("node", "child", F.char_length("label").alias("size"), F.substring("label", F.lit(1), F.lit(1)).alias("letter"),
                           _rest("label", F.lit(1)).alias("tail"))
    # Of two words that differ in a letter, the one with the lesser letter looks for the other.
    parted = F.when(F.col("skipped") == "", F.substring("rest", F.lit(1), F.lit(1)) != F.col("letter")).otherwise(
        F.col("skipped") < F.col("letter"))
    frontier = own.join(letters, "node").where(parted & F.startswith("rest", "tail")).select(
        F.concat("head", "skipped", "rest").alias("word"), "n", "backward", F.concat("head", "letter", "rest").alias("near"),
        (depth + F.col("size")).alias("depth"), F.col("child").alias("node"))

    # Most spellings are no word at all, which a small filter on the whole spelling tells before any node is looked up.
    spelt = F.when(F.col("backward"), F.reverse("near")).otherwise(F.col("near"))
    frontier = may_match(frontier.withColumn("spelt", spelt), words.select(F.col("word").alias("spelt")), "spelt").drop("spelt")

    ended = F.col("depth") == F.char_length("near")
    found = []
    while True:
        frontier = stored(frontier)
        found.append(frontier.where(ended).select("word", "n", "backward", "near"))
        going = frontier.where(~ended)
        if going.isEmpty():
            break
        size_of_label = F.char_length("label")
        frontier = going.join(edges, "node").where(F.substring("near", depth + 1, size_of_label) == F.col("label")).select(
            "word", "n", "backward", "near", (depth + size_of_label).alias("depth"), F.col("child").alias("node"))

    states = found[0]
    for more in found[1:]:
        states = states.unionByName(more)
    back = F.col("backward")
    pairs = states.select("n", *(F.when(back, F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")), "backward")
    # A letter put into a run of equal ones is found from both sides; it counts from the first.
    half = F.floor(size / 2)
    pairs = pairs.where(~back | (F.substring("word", F.lit(1), half) != F.substring("near", F.lit(1), half)))
    pairs = pairs.drop("backward").join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(*turned.columns).unionByName(turned)


def with_forms(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for all ``words``.

    ``form`` is the commonest near word (of several, the first in code-point
    order) if it is ``FORM_RATIO`` times as common as the word; ``root`` is
    where following forms ends, the word itself if it has none.
    """
    rows = words.select("word", "n", F.lit(0).alias("near_count"), F.lit(None).cast("struct<less:long,form:string>").alias("best"))
    common = F.when(F.col("near_n") >= FORM_RATIO * F.col("n"), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    rows = rows.unionByName(pairs.select("word", "n", F.lit(1).alias("near_count"), common.alias("best")))
    all_words = stored(rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("near_count").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))

    # Each round doubles how many forms are followed, and each form is several times as common as the one before.
    roots = all_words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots)
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(step, "root", "left_semi").isEmpty():
            break
        roots = roots.join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return all_words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents of ``folder``: ``word, n, n_near, form, form_n, root``.

    Some runs lose a letter first, so that there are misspellings to find.
    """
    words = stored(count_words(read_table(spark, folder, "documents").select("doc_id", "text"), misspelt))
    return with_forms(words, near_words(words))
