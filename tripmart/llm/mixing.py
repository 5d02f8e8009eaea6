"""Mix sources to target weights: a token budget flows down a tree of domains, languages and sources.

Each node shares its budget among its children by weight. A child that holds less than its share
gives the rest back, and its siblings take it up before anything returns to the level above. A leaf
then supplies its budget from seeded epochs: whole passes over its documents, and of the next pass
the first documents in a random order that depends on the seed and the epoch.

Only counts per leaf move; documents stay where they are read. All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.quality_rules import BLANK_RUN, BLANKS
from tripmart.llm.shared import checkpointed, read_table

# Most leaves whose budgets are broadcast to the documents; beyond it Spark chooses the join.
BROADCAST_LEAVES = 200_000
# Each leaf's random order is cut into this many cells; only one cell per leaf is sorted.
CELL_BITS = 12


def count_words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, BLANK_RUN))).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    weight = F.lit(1.0)
    for name, value in weights.get(level, {}).items():
        weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
    return weight


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float,
) -> DataFrame:
    """Share ``total`` tokens among ``leaves`` (the ``levels`` and their ``capacity``); adds ``budget``.

    Among siblings ordered by capacity per weight, those that run short come first. The others
    share by weight what these leave over.
    """
    budgets = leaves.agg(F.least(F.lit(float(total)), F.coalesce(F.sum("capacity"), F.lit(0.0))).alias("budget"))
    for depth, level in enumerate(levels, 1):
        above, here = list(levels[: depth - 1]), list(levels[:depth])
        nodes = leaves.groupBy(*here).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights))
        nodes = nodes.join(budgets.withColumnRenamed("budget", "given"), above) if above else nodes.join(F.broadcast(
            budgets.withColumnRenamed("budget", "given")), F.lit(True))
        family = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        earlier = family.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), level).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("given") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
        open_weight = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
        nodes = nodes.withColumn("short", F.coalesce(F.col("capacity") <= F.try_divide(F.col("weight") * left, open_weight) * (1 + 1e-12), F.lit(False)))
        rest = F.col("given") - F.coalesce(F.sum(F.when(F.col("short"), F.col("capacity"))).over(family), F.lit(0.0))
        shared = F.try_divide(F.col("weight") * rest, F.sum(F.when(~F.col("short"), F.col("weight"))).over(family))
        budgets = nodes.withColumn("budget", F.when(F.col("short"), F.col("capacity")).otherwise(F.coalesce(shared, F.lit(0.0)))).select(*here, "budget")
    return leaves.join(budgets, list(levels))


def _order(seed: int, epoch: Column, identity: Column) -> Column:
    return F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), epoch.cast("long"), identity), F.lit(1))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    total_tokens: float | None = None,
    most_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Rows of ``docs`` chosen so that each node of the tree gets its share of ``total_tokens``.

    ``levels`` names the tree's levels from the top and how to read them from a row; ``weights``
    gives weights by level and name, 1 where none is given. A leaf is read at most ``most_epochs``
    times. Without ``total_tokens`` the result is as large as the input. Tokens are words.

    Returns the columns of ``docs`` and ``epoch``, from 0, which replaces a column of this name. An
    empty table gives an empty result. A document that crosses the end of a
    budget is included. Null and empty names are one node. Texts without words follow their leaf's
    order at no cost. Rows that are equal in doc_id and text are taken or left together.
    """
    names = list(levels)
    columns = [c for c in docs.columns if c.lower() != "epoch"]
    tree = {f"_{name}": F.coalesce(column.cast("string"), F.lit("")) for name, column in levels.items()}
    identity = F.xxhash64("doc_id", "text")
    sizes = checkpointed(docs.select(
        *[column.alias(name) for name, column in zip(names, tree.values())], identity.alias("identity"), count_words(F.col("text")).alias("tokens")))
    leaves = checkpointed(sizes.groupBy(*names).agg(F.sum("tokens").cast("double").alias("tokens")))
    leaves = leaves.withColumn("capacity", F.col("tokens") * most_epochs)
    total = total_tokens if total_tokens is not None else leaves.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = leaf_budgets(leaves, names, weights, total)
    whole = F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0))
    budgets = checkpointed(budgets.select(
        *names, whole.alias("epochs"), F.greatest(F.col("budget") - whole * F.col("tokens"), F.lit(0.0)).alias("rest")))
    budgets = F.broadcast(budgets) if budgets.count() <= BROADCAST_LEAVES else budgets

    ordered = sizes.join(budgets, names).withColumn("place", _order(seed, F.col("epochs"), F.col("identity")))
    ordered = ordered.withColumn("cell", F.shiftright("place", 63 - CELL_BITS))
    cells = ordered.groupBy(*names, "cell").agg(F.sum("tokens").alias("cell_tokens"), F.first("rest").alias("rest"))
    until = F.sum("cell_tokens").over(Window.partitionBy(*names).orderBy("cell"))
    last_cells = cells.withColumn("before", until - F.col("cell_tokens")).where(
        "before < rest AND rest <= before + cell_tokens").select(*names, "cell", "before")
    in_cell = Window.partitionBy(*names).orderBy("place")
    ends = (
        ordered.join(F.broadcast(last_cells) if last_cells.count() <= BROADCAST_LEAVES else last_cells, [*names, "cell"])
        .withColumn("reached", F.col("before") + F.sum("tokens").over(in_cell) - F.col("tokens"))
        .where("reached < rest").groupBy(*names).agg(F.max("place").alias("last_place"))
    )
    chosen = checkpointed(budgets.join(ends, names, "left").select(
        *[F.col(name).alias(f"_{name}") for name in names], F.col("epochs").alias("_epochs"), F.coalesce("last_place", F.lit(-1)).alias("_last_place")))
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_LEAVES else chosen
    partial = (_order(seed, F.col("_epochs"), F.col("_identity")) <= F.col("_last_place")).cast("long")
    # Rows travel whole, so that their columns cannot meet those of the tree.
    rows = docs.select(F.struct(*columns).alias("row"), identity.alias("_identity"), *[c.alias(name) for name, c in tree.items()])
    return (
        rows.join(chosen, list(tree)).withColumn("_times", F.col("_epochs") + partial).where("_times > 0")
        .select("row.*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_times") - 1)).alias("epoch"))
    )


def tree_of_documents() -> dict[str, Column]:
    """Domain, language and source of a document; five consecutively numbered sources are a domain."""
    number = F.expr("try_cast(regexp_extract(source, '[0-9]+', 0) AS int)")
    return {"domain": F.floor(number / 5), "lang": F.col("lang"), "source": F.col("source")}


# English leads within each domain; domains and sources weigh the same.
WEIGHTS = {"lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mixture as large as the input, with the epoch each is read in."""
    docs = read_table(spark, folder, "documents")
    levels = tree_of_documents()
    return mix_sources(docs, levels, WEIGHTS).select("doc_id", "epoch", levels["domain"].alias("domain"), "lang", "source")
