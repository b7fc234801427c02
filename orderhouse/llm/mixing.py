"""Mixing of sources to target weights with soft membership.

Where a document was found says only roughly what it is: part of every source
reads like another one.  A naive Bayes table, counted over all documents with a
recorded source, gives each document a probability for every source.  Rates,
that is how often a document is taken, are then fitted so that the expected
tokens of each source match the targets while rates stay near 1.

Documents with the same source and features share their rate, so the fit runs
over one row for each such cell.  What the table says depends on the features
alone, so it has one row for each kind of text and source.  All steps are
DataFrame operations, and nothing is collected for each source.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.stored import stored
from orderhouse.sources.tables import read_table

logger = logging.getLogger(__name__)

# How far a recorded source is believed; the rest of the membership follows the classifier.
TRUST = 0.8
# Without targets, sources weigh as their tokens to this power, which evens them out.
EVENING = 0.7
BROADCAST_CELLS = 100_000
# Tables of the fit up to this size stay in one task, which saves their shuffles.
TASK_ROWS = 500_000

# The fit ends when so many steps together bring the largest miss down by less than a hundredth.
PATIENCE = 15
# By how much of its own tokens a source may miss its target.
TOLERANCE = 1e-3

# Binned features and how many bins each has.
FEATURES = {"f_length": 9, "f_word": 13, "f_marks": 6, "f_foreign": 6}


def _bin(x: Column, width: float, most: int) -> Column:
    return F.least(F.floor(x / width), F.lit(most)).cast("int")


def _described(documents: DataFrame) -> DataFrame:
    """``document`` as a struct, its source, number of tokens, binned features and cell."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    rows = documents.select(F.struct("*").alias("document")).select(
        "document", F.col("document.source").alias("source"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        _bin(F.log2(chars), 2, 8).alias("f_length"),
        (F.length(text) - F.length(F.translate(text, ".,;:!?#$%&*|", ""))).alias("marks"),
        (F.octet_length(text) - F.length(text)).alias("foreign"), chars.alias("chars"))
    return rows.select(
        "document", "source", "tokens", "f_length", _bin(F.col("chars") / F.greatest("tokens", F.lit(1)), 1, 12).alias("f_word"),
        _bin(F.col("marks") / F.col("chars"), 0.02, 5).alias("f_marks"), _bin(F.col("foreign") / F.col("chars"), 0.03, 5).alias("f_foreign"),
    ).withColumn("cell", F.xxhash64("source", *FEATURES))


def _in_tasks(table: DataFrame, rows: int) -> DataFrame:
    return table.coalesce(1) if rows <= TASK_ROWS else table.repartition(-(-rows // TASK_ROWS))


def _sources(cells: DataFrame) -> DataFrame:
    """Documents and tokens of each recorded source, and its documents in every bin of each feature."""
    bins = [F.array(*(F.sum(F.when(F.col(f) == i, F.col("documents")).otherwise(0)) for i in range(n))).alias(f"n_{f}")
            for f, n in FEATURES.items()]
    return cells.where("source is not null").groupBy("source").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"), *bins)


def _members(cells: DataFrame, sources: DataFrame, n_sources: int) -> DataFrame:
    """``kind, source, share``: the probability of every source for each kind of text."""
    kinds = stored(cells.select("kind", *FEATURES).distinct())
    rows = kinds.count() * n_sources
    odds = F.col("documents").cast("double")
    for f in FEATURES:
        odds = odds * (F.get(f"n_{f}", f) + 1.0) / (F.col("documents") + 20.0)
    pairs = stored(_in_tasks(sources, rows).crossJoin(F.broadcast(kinds)).select("kind", "source", odds.alias("odds")))
    pairs = pairs.coalesce(1) if rows <= TASK_ROWS else pairs
    whole = pairs.groupBy("kind").agg(F.sum("odds").alias("all"))
    members = stored(pairs.join(whole, "kind").select("kind", "source", (F.col("odds") / F.col("all")).alias("share")))
    return members.coalesce(1) if rows <= TASK_ROWS else members


def _rated(cells: DataFrame, members: DataFrame, prices: DataFrame) -> DataFrame:
    """Add to each cell its rate, 1 less the prices of what it holds, cut at 0, and how far its source is believed."""
    prices = prices.select("source", "price")
    kinds = members.join(prices, "source").groupBy("kind").agg(F.sum(F.col("share") * F.col("price")).alias("read"))
    trust = F.when(F.col("source").isNull(), 0.0).otherwise(TRUST)
    cost = F.col("trust") * F.coalesce("price", F.lit(0.0)) + (1 - F.col("trust")) * F.col("read")
    return cells.withColumn("trust", trust).join(kinds, "kind").join(prices, "source", "left").withColumn(
        "rate", F.greatest(F.lit(0.0), 1.0 - cost))


def _with_expected(cells: DataFrame, members: DataFrame, prices: DataFrame) -> DataFrame:
    """Add to ``prices`` the tokens to expect of each source."""
    rated, taken = _rated(cells, members, prices), F.col("tokens") * F.col("rate")
    recorded = rated.where("source is not null").groupBy("source").agg(F.sum(F.col("trust") * taken).alias("recorded"))
    kinds = rated.groupBy("kind").agg(F.sum((1 - F.col("trust")) * taken).alias("taken"))
    read = members.join(kinds, "kind").groupBy("source").agg(F.sum(F.col("share") * F.col("taken")).alias("read"))
    return prices.join(recorded, "source").join(read, "source").withColumn(
        "expected", F.col("recorded") + F.col("read")).drop("recorded", "read")


def fit_rates(cells: DataFrame, members: DataFrame, targets: DataFrame) -> DataFrame:
    """``cell, rate``: nonnegative rates near 1 whose expected tokens for each ``source`` are its ``target``.

    Projected-gradient least squares: the residuals of all steps add up in one
    price for each source, and a rate is 1 less the prices of what the cell
    holds, cut at 0.  Steps carry momentum and go on until all targets are met or
    come no nearer; those missed are logged.  A step is a few aggregations and
    keeps no state on executors.
    """
    missed = F.col("expected") - F.col("target")
    # Without prices every rate is 1, and a source's expected tokens are all that it can lose.
    prices = stored(_with_expected(cells, members, targets.withColumn("price", F.lit(0.0))).withColumn("scale", F.greatest("expected", F.lit(1e-9))))
    off = F.abs(missed) / F.col("scale")
    prices, best, least, mark, idle, run = prices.withColumn("last", F.lit(0.0)), prices, float("inf"), float("inf"), 0, 0
    while True:
        most = prices.agg(F.max(off)).first()[0]
        mark, idle = (most, 0) if most < 0.99 * mark else (mark, idle + 1)
        run = run + 1 if most < 2 * least else 0  # start anew where the momentum led away
        if most < least:
            best, least = prices, most
        if least <= TOLERANCE or idle == PATIENCE:
            break
        step = F.col("price") + missed / F.col("scale")
        moved = prices.select("source", "target", "scale", step.alias("last"),
                              (step + (step - F.col("last")) * (run / (run + 3))).alias("price"))
        prices = stored(_with_expected(cells, members, moved))
    if least > TOLERANCE:
        late = best.where(off > TOLERANCE)
        worst = late.orderBy(off.desc()).select("source", "target", "expected").limit(10).collect()
        logger.warning("%d sources miss their targets, most of all %s", late.count(), [tuple(r) for r in worst])
    return _rated(cells, members, best).select("cell", "rate")


def with_rates(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``document`` (the columns of a row, as a struct), ``source``, ``tokens``, ``rate`` and ``copies``.

    ``weights`` gives the share of tokens that each source should have; sources
    that it leaves out get none.  The whole keeps its number of tokens.
    ``copies`` is the rate rounded up or down at random, by a hash of the id.

    Tokens are runs without white space.  Rows without a source belong to the
    sources that they read like; with no recorded source at all, every rate is
    1.  Null and empty texts have no tokens and take the rate of their cell.
    """
    described = _described(documents)
    cells = stored(described.groupBy("cell", "source", *FEATURES).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("documents")).withColumn("kind", F.xxhash64(*FEATURES)))
    cells = cells.coalesce(1) if cells.count() <= TASK_ROWS else cells
    sources = stored(_sources(cells))
    if weights:
        given = documents.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        wanted = sources.join(given, "source", "left").select("source", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    else:
        wanted = sources.select("source", F.pow("tokens", F.lit(EVENING)).alias("weight"))
    n_sources, known = sources.agg(F.count("*"), F.sum("tokens")).first()
    if known:
        whole = cells.agg(F.sum("tokens")).first()[0] / wanted.agg(F.sum("weight")).first()[0]
        targets = wanted.select("source", (F.col("weight") * whole).alias("target"))
        targets = targets.coalesce(1) if n_sources <= TASK_ROWS else targets
        rates = stored(fit_rates(cells, _members(cells, sources, n_sources), targets))
    else:
        rates = cells.select("cell", F.lit(1.0).alias("rate"))
    # One short row for each cell: broadcast while they are few, which the count shows.
    side = F.broadcast(rates) if rates.count() <= BROADCAST_CELLS else rates
    draw = F.pmod(F.xxhash64(F.lit("copies"), "document.doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return described.join(side, "cell").select(
        "document", "source", "tokens", "rate", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``documents`` with each row as often as its rate says; all columns stay."""
    return with_rates(documents, weights).where("copies > 0").select(
        "document", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("document.*")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document of ``folder`` for an evened-out mixture: ``doc_id, source, n_tokens, rate, copies``."""
    found = with_rates(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return found.select("document.doc_id", "source", F.col("tokens").alias("n_tokens"), "rate", "copies")
