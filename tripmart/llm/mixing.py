"""Mix sources by temperature and fill a token budget with them, in pure SQL.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural mix and 0
makes all sources equal. Its budget is filled with passes over its documents, each in a new order of
blocks, of which the last stops where the budget runs out. No source is ever sorted in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

# Each job evaluates all the midpoints that so many halvings could ask for.
_BISECTION_STEPS_PER_JOB = 6
_BISECTION_JOBS = 5
# The blocks of a pass are summed up in sections, told apart by so many leading bits of their order.
_SECTION_BITS = 12


@dataclass(frozen=True)
class MixtureConfig:
    """What a mix has to achieve.

    The exponent is the largest at which the weights' entropy reaches ``target_entropy``, a fraction
    of that of equal weights. It is raised again if a source would then be repeated more than
    ``max_epochs`` times. The budget is by default the size of the corpus.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_docs: int = 1024
    seed: int = 0


def token_count(text: Column) -> Column:
    """The words between ASCII white space, and one token for the end of the document."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def _sum_preceding_tokens(window: WindowSpec) -> Column:
    so_far = F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return so_far - F.col("tokens")


def solve_exponent(sources: DataFrame, budget: int, mixture: MixtureConfig) -> float:
    """Bisect [0, 1] for the exponent; entropy and repetition both fall as it rises."""
    tokens = F.col("tokens")
    exponent = F.col("exponent")
    mass = F.pow(tokens, exponent)
    entropy = F.log(F.sum(mass)) - F.sum(mass * F.log(mass)) / F.sum(mass)
    diverse = entropy >= mixture.target_entropy * F.log(F.count("*")) - 1e-12
    overused = budget * F.max(mass / tokens) / F.sum(mass) > mixture.max_epochs
    low, width, points = 0.0, 1.0, 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        width /= points
        trials = F.explode(F.lit([low + width * step for step in range(1, points + 1)]))
        verdicts = sources.withColumn("exponent", trials).groupBy(exponent)
        verdicts = verdicts.agg((diverse | overused).alias("go_higher"))
        low = verdicts.filter("go_higher").agg(F.max(exponent)).first()[0] or low
        if low == 1:
            break
    return low


def allocate_source_budgets(
    sources: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a stored table of ``tokens`` per source."""
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total if mixture.budget_tokens is None else mixture.budget_tokens
    if total and budget > mixture.max_epochs * total:
        raise ValueError(
            f"{mixture.max_epochs} passes over {total} tokens cannot fill {budget}"
        )
    exponent = F.lit(solve_exponent(sources, budget, mixture) if total else 1.0)
    mass = F.pow("tokens", exponent)
    weight = mass / (sources.agg(F.sum(mass)).first()[0] or 1.0)
    share = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": exponent, "weight": weight, "budget": share}
    )


def _schedule_blocks(blocks: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Each use of a block: its ``epoch``, and at which token of its source's budget it starts."""
    sources = materialize(blocks.groupBy("origin").agg(F.sum("tokens").alias("tokens")))
    budgets = allocate_source_budgets(sources, mixture).withColumnRenamed(
        "tokens", "source_tokens"
    )
    epochs = F.sequence(F.lit(0), F.expr("budget div source_tokens").cast("int"))
    uses = blocks.join(broadcast_if_small(budgets), "origin").withColumn(
        "epoch", F.explode(epochs)
    )
    shuffled = F.xxhash64(F.lit(mixture.seed), "origin", "epoch", "block")
    uses = materialize(
        uses.withColumn("section", F.shiftright(shuffled, 64 - _SECTION_BITS))
    )

    section = ["origin", "epoch", "section"]
    earlier = _sum_preceding_tokens(
        Window.partitionBy("origin", "epoch").orderBy("section")
    )
    sections = uses.groupBy(section).agg(F.sum("tokens").alias("tokens"))
    uses = uses.join(sections.select(*section, earlier.alias("earlier")), section)
    within = _sum_preceding_tokens(
        Window.partitionBy(section).orderBy(shuffled, "block")
    )
    start = F.col("epoch") * F.col("source_tokens") + F.col("earlier") + within
    uses = uses.withColumn("start", start).filter("start < budget")
    return uses.select(
        "origin", "block", "epoch", "start", "budget", "weight", "exponent"
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """A row for each time that a document (``doc_id``, ``text``, ``source``) enters the mix.

    These columns are added, or replace those of the same name: the document's ``n_tokens``, the
    ``epoch`` of this use, the source's ``weight``, the ``exponent``, and a ``position`` in [0, 1).
    Reading by position interleaves all sources at their weights from the first token to the last.

    A source exceeds its budget by less than one document. Null is a source of its own, a null or
    empty text has one token, and repeated rows are documents like any other.
    """
    largest = (
        docs.groupBy("source").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
    )
    n_blocks = math.ceil((largest or 1) / mixture.block_docs)
    added = ["n_tokens", "epoch", "position", "weight", "exponent"]
    docs = docs.drop(*added)
    carried = {name: f"column_{n}" for n, name in enumerate(docs.columns)}
    doc_id, text, source = (
        F.col(carried[name]) for name in ("doc_id", "text", "source")
    )
    lot = F.xxhash64(F.lit(mixture.seed), doc_id, text)
    rows = docs.toDF(*carried.values()).withColumns(
        {
            # Wrapped in a struct, a null source joins with itself.
            "origin": F.struct(source),
            "block": F.pmod(lot, F.lit(n_blocks)),
            "lot": lot,
            "tokens": token_count(text),
        }
    )
    key = ["origin", "block"]
    blocks = materialize(rows.groupBy(key).agg(F.sum("tokens").alias("tokens")))
    placed = rows.withColumn(
        "offset", _sum_preceding_tokens(Window.partitionBy(key).orderBy("lot"))
    )
    start = F.col("start") + F.col("offset")
    mixed = placed.join(_schedule_blocks(blocks, mixture), key).filter(
        start < F.col("budget")
    )
    mixed = mixed.withColumns(
        {"n_tokens": F.col("tokens"), "position": start / F.col("budget")}
    )
    return mixed.select(*carried.values(), *added).toDF(*carried, *added)
